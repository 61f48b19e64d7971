"""Fixed schemas and feature lists of the five inputs and their messages."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "timestamp": T.TimestampType(), "binary": T.BinaryType(), "array<double>": T.ArrayType(T.DoubleType()),
}


def _struct(spec: str) -> T.StructType:
    """A schema from 'name type, name type, ...' over the few types used here."""
    fields = []
    for item in spec.split(","):
        name, dtype = item.split()
        fields.append(T.StructField(name, _TYPES[dtype.lower()]))
    return T.StructType(fields)


# Clinical screening records as exported: nine cell scores 1..10 and the
# diagnosis code (2 benign, 4 malignant).  bnuc is text in the export.
CLINICAL_FEATURES = ["thickness", "size", "shape", "madh", "epsize", "bnuc", "bchrom", "nNuc", "mit"]
CLINICAL_RAW = _struct(
    "id BIGINT, thickness INT, size INT, shape INT, madh INT, epsize INT, bnuc STRING, "
    "bchrom INT, nNuc INT, mit INT, class INT"
)
CLINICAL_LABEL = "class"

# Messages of the two clinical topics: the nine scores plus identity and place.
CLINICAL_MESSAGE = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in CLINICAL_FEATURES]
    + [T.StructField(c, T.StringType()) for c in ["ville", "nom", "prenom", "dateNaiss", "lat", "lon"]]
)
SCREENING_MESSAGE = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in CLINICAL_FEATURES]
    + [
        T.StructField(c, T.StringType())
        for c in ["user", "nom_patient", "prenom_patient", "telephone_patient", "lat", "lon", "ville"]
    ]
)

# Daily battery readings per site; Energy_consomme is the regression label.
ENERGY = _struct("Date STRING, lat DOUBLE, lon DOUBLE, Energy_restante DOUBLE, Energy_consomme DOUBLE")
ENERGY_FEATURES = ["lat", "lon", "Energy_restante"]
ENERGY_LABEL = "Energy_consomme"

# Ride pickups; messages carry the time as text.
TRIP = _struct("dt TIMESTAMP, lat DOUBLE, lon DOUBLE, base STRING")
TRIP_MESSAGE = _struct("dt STRING, lat DOUBLE, lon DOUBLE, base STRING")
TRIP_FEATURES = ["lat", "lon"]

# Product reviews; label is 1.0 for 4-5 stars, 0.0 for 1-2, null otherwise.
REVIEW = _struct("_id STRING, overall DOUBLE, summary STRING, reviewText STRING, label DOUBLE")
REVIEW_TEXT = "reviewText"
REVIEW_LABEL = "label"

# One record as a message broker delivers it.
BROKER_RECORD = _struct(
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
