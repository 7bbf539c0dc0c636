"""Command line for the batch jobs: ``python -m sensorframe <job> --data DIR --out DIR``.

Jobs:
  clean      write the clean tables and quarantines
  report     write the answers document of the six questions (--csv: from readings.csv,
             instrument_log.csv and pollutants.csv with their published headers)
  forecast   write the hourly forecast series (JSON lines, or one document with --single)
  anomaly    write the anomaly series and the holdout metrics
"""

from __future__ import annotations

import argparse

from sensorframe.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sensorframe", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["clean", "report", "forecast", "anomaly"])
    parser.add_argument("--data", required=True, help="folder holding the raw tables")
    parser.add_argument("--out", required=True, help="output folder or file prefix")
    parser.add_argument("--single", action="store_true", help="write one target document (small job lists)")
    parser.add_argument("--csv", action="store_true", help="read CSV exports instead of Parquet tables (report only)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    if args.csv and args.job != "report":
        parser.error("--csv goes with the report only")

    spark = build_session(f"sensorframe-{args.job}", master=args.master)
    if args.job == "clean":
        from sensorframe.plans.tables import write_clean_tables

        write_clean_tables(spark, args.data, args.out)
    elif args.job == "report":
        from sensorframe.plans.questions import write_answers, write_export_answers

        if args.csv:
            files = [f"{args.data}/{name}.csv" for name in ("readings", "instrument_log", "pollutants")]
            write_export_answers(spark, *files, args.out)
        else:
            write_answers(spark, args.data, args.out)
    elif args.job == "forecast":
        from sensorframe.plans.forecast import write_forecast_series

        write_forecast_series(spark, args.data, args.out, single_document=args.single)
    else:
        from sensorframe.plans.anomaly import status_classifier_metrics, write_anomaly_series

        write_anomaly_series(spark, args.data, f"{args.out}/series", single_document=args.single)
        status_classifier_metrics(spark, args.data).write.mode("overwrite").parquet(f"{args.out}/metrics")
    spark.stop()


if __name__ == "__main__":
    main()
