"""scorelane: train tabular models on Spark and score batch tables or live JSON streams.

The package is a set of DataFrame -> DataFrame functions that work on batch
and streaming input alike, plus the jobs that chain them:

* ``sources``   -- tables, CSV/JSON readers, message topics (Kafka or a
  folder-backed log), saved models and tables keyed by id.
* ``functions`` -- column expressions: payload decoding, JSON parsing and
  encoding, the UTC processing stamp, the location text.
* ``operators`` -- cleaning, keyed splits, feature assembly, message
  validation and de-duplication, explicit scoring, evaluation metrics.
* ``models``    -- the four estimators with their fixed parameters, the review
  text classifier, and readers of fitted weights.
* ``plans``     -- the training, batch-scoring, evaluation and lookup jobs.
* ``streaming`` -- the scoring streams, checkpointed, with dead letters.
* ``cli``       -- ``python -m scorelane run <job> <data_dir>`` and ``serve``
  (the four scoring streams against Kafka).

The library never sets a master, broker or path of its own: every job takes
the caller's session and explicit locations.
"""

__version__ = "0.1.0"
