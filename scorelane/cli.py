"""Command line: run one job on a data folder, or serve the scoring streams from Kafka.

    spark-submit scorelane/cli.py run train_logistic hdfs:///data/screening --show 20
    spark-submit scorelane/cli.py run batch_score_energy hdfs:///data/screening --out hdfs:///out/energy
    spark-submit scorelane/cli.py serve --brokers broker:9092 --models hdfs:///models \\
        --work hdfs:///scoring [--starting latest] [--max-offsets 100000]

``serve`` loads the saved models from ``<models>/logistic``, ``/mlp``, ``/gbt`` and ``/kmeans``
(model homes as written by the trainers), starts the four scoring streams on their topics,
publishes to ``<topic>_scored``, keeps checkpoints and dead letters under ``<work>``, and blocks;
if any stream fails, the others are stopped and the error is raised.  The session comes from
spark-submit: no master is set here.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from scorelane.plans import clinical, energy, messages, reviews, roundtrip, trips
from scorelane.sources import models as model_io
from scorelane.sources import topics
from scorelane.streaming import jobs, scoring

BATCH_JOBS = {
    # message log
    "read_topic": messages.read_topic,
    "decode_payload": messages.decode_payload_rows,
    "parse_json_clinical": messages.parse_json_clinical,
    "parse_json_screening": messages.parse_json_screening,
    "parse_json_energy": messages.parse_json_energy,
    "parse_json_trips": messages.parse_json_trips,
    "parse_json_reviews": messages.parse_json_reviews,
    "location": messages.location,
    "dead_letter_messages": messages.dead_letter_messages,
    "validate_messages": messages.validate_messages,
    "dedupe_redelivered_messages": messages.dedupe_redelivered_messages,
    # tumour screening
    "clean_clinical_records": clinical.clean_clinical_records,
    "keyed_split": clinical.keyed_split,
    "index_label": clinical.index_label,
    "train_logistic": clinical.train_logistic,
    "train_mlp": clinical.train_mlp,
    "fit_logistic": clinical.fit_logistic,
    "fit_mlp": clinical.fit_mlp,
    "score_logistic": clinical.score_logistic,
    "score_mlp": clinical.score_mlp,
    "batch_score_clinical": clinical.batch_score_clinical,
    "evaluate_logistic_holdout": clinical.evaluate_logistic_holdout,
    "evaluate_mlp_holdout": clinical.evaluate_mlp_holdout,
    # site energy
    "preview": energy.preview,
    "train_gbt": energy.train_gbt,
    "fit_gbt": energy.fit_gbt,
    "score_gbt": energy.score_gbt,
    "batch_score_energy": energy.batch_score_energy,
    "evaluate_gbt_holdout": energy.evaluate_gbt_holdout,
    # ride pickups
    "conform": trips.conform,
    "train_kmeans": trips.train_kmeans,
    "fit_kmeans": trips.fit_kmeans,
    "assign_clusters": trips.assign_clusters,
    "batch_assign_trips": trips.batch_assign_trips,
    "evaluate_kmeans_cost": trips.evaluate_kmeans_cost,
    # reviews
    "train_review_classifier": reviews.train_review_classifier,
    "evaluate_review_classifier": reviews.evaluate_review_classifier,
    "batch_score_reviews": reviews.batch_score_reviews,
    "publish_reviews": reviews.publish_reviews,
    # models and streams drained once
    "model_round_trip": roundtrip.model_round_trip,
    "stream_logistic": jobs.stream_logistic,
    "stream_mlp": jobs.stream_mlp,
    "stream_gbt": jobs.stream_gbt,
    "stream_kmeans": jobs.stream_kmeans,
    "stream_reviews_to_table": jobs.stream_reviews_to_table,
    "run_streams": jobs.run_streams,
    "stream_throughput": jobs.stream_throughput,
    "find_reviews_sample": jobs.find_reviews_sample,
    "find_reviews_by_rating_and_id": jobs.find_reviews_by_rating_and_id,
    "find_reviews_true_negatives": jobs.find_reviews_true_negatives,
}

STREAMS = {
    "logistic": scoring.logistic_job,
    "mlp": scoring.mlp_job,
    "gbt": scoring.gbt_job,
    "kmeans": scoring.kmeans_job,
}


def run(spark: SparkSession, args) -> None:
    result = BATCH_JOBS[args.job](spark, args.data_dir)
    if args.explain:
        result.explain("formatted")
        return
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


def serve(spark: SparkSession, args) -> None:
    work = args.work.rstrip("/")
    started = []
    for name, make in STREAMS.items():
        job = make(model_io.load_model(spark, f"{args.models.rstrip('/')}/{name}"))
        source = topics.kafka_source(
            args.brokers, job.spec.topic, group_id=args.group, max_offsets_per_trigger=args.max_offsets,
            min_partitions=args.min_partitions,
        )
        sink = topics.kafka_sink(args.brokers, f"{job.spec.topic}_scored")
        paths = jobs.RunPaths(f"{work}/{name}")
        started.append(jobs.start_topic_stream(
            spark, job, source, paths, starting=args.starting, available_now=False, sink=sink, query_name=job.name,
        ))
    scoring.run_streams(spark, started, until="any")


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    parser = argparse.ArgumentParser(prog="scorelane")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("run", help="run one job on a data folder")
    r.add_argument("job", choices=sorted(BATCH_JOBS))
    r.add_argument("data_dir")
    r.add_argument("--out", help="write the result as Parquet to this new folder")
    r.add_argument("--show", type=int, default=20)
    r.add_argument("--explain", action="store_true", help="print the formatted physical plan of the result")
    s = sub.add_parser("serve", help="score the four Kafka topics until stopped")
    s.add_argument("--brokers", required=True, help="Kafka bootstrap servers")
    s.add_argument("--models", required=True, help="folder holding the logistic, mlp, gbt and kmeans model homes")
    s.add_argument("--work", required=True, help="shared folder for checkpoints and dead letters")
    s.add_argument("--group", help="consumer group (sent as kafka.group.id)")
    s.add_argument("--starting", choices=["earliest", "latest"], default="latest", help="start position without a checkpoint")
    s.add_argument("--max-offsets", type=int, default=None, help="largest micro-batch, in offsets")
    s.add_argument("--min-partitions", type=int, default=None, help="split topic partitions over at least this many tasks")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"scorelane-{args.command}").getOrCreate()
    (run if args.command == "run" else serve)(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
