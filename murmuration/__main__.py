"""Run one query over a folder of tables and write its result as Parquet.

    python -m murmuration trending.trending_hashtags /data/tables /data/out/trending

The query is named ``<module>.<function>`` from ``murmuration.plans`` (for example
``feed.text_stats_by_user``, ``stations.band_totals``, ``streams.trending_hashtags_stream``).
"""

from __future__ import annotations

import argparse
import importlib

from murmuration.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="murmuration")
    parser.add_argument("query", help="<module>.<function> in murmuration.plans")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("out_path", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--root", default=None,
                        help="state folder of a stream query, which goes on where it stopped")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.query.partition(".")
    module = importlib.import_module(f"murmuration.plans.{module_name}")
    query = getattr(module, function_name)
    spark = build_session(f"murmuration-{function_name}", master=args.master)
    options = {"root": args.root} if args.root else {}
    query(spark, args.tables_dir, **options).write.mode("overwrite").parquet(args.out_path)
    spark.stop()


if __name__ == "__main__":
    main()
