"""Command line for the scheduled jobs.

    python -m marketlens <job> --data DIR --out DIR [--strict] [--as-of DATE]
    python -m marketlens merge-profits --data DIR --out DIR --batch DIR
    python -m marketlens stream-activity --data DIR --out STATE_DIR [--files PATTERN]

Jobs: ingest, ingest-dumps, ndjson, profits, profits-from-dumps, features,
features-bounded, rolling-features, study, study-from-dumps, ordered-bets;
merge-profits and merge-features bring a table up to date with new rows; stream-bets,
stream-activity and stream-markets take in files that arrived since their last run.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from marketlens.plans import scheduled
from marketlens.session import build_session
from marketlens.streaming import bet_stream, market_windows

JOBS = {
    "ingest": lambda s, a: scheduled.ingest_exports(s, a.data, a.out),
    "ingest-dumps": lambda s, a: [r.asDict() for r in
                                  scheduled.ingest_dump_files(s, a.data, a.out).collect()],
    "ndjson": lambda s, a: scheduled.write_ndjson(s, a.data, a.out),
    "profits": lambda s, a: scheduled.write_profits(s, a.data, a.out),
    "profits-from-dumps": lambda s, a: scheduled.write_profits_from_dumps(s, a.data, a.out),
    "features": lambda s, a: scheduled.write_features(s, a.data, a.out, strict=a.strict, as_of=a.as_of),
    "features-bounded": lambda s, a: scheduled.write_features(s, a.data, a.out, strict=a.strict,
                                                              bounded=True, as_of=a.as_of),
    "merge-profits": lambda s, a: scheduled.merge_new_bets_into_profits(s, a.data, f"{a.out}/profits", a.batch),
    "merge-features": lambda s, a: scheduled.merge_new_rows_into_features(s, a.data, f"{a.out}/churn_features", a.batch),
    "stream-bets": lambda s, a: bet_stream.stream_ingest_bets(s, a.data, a.out, a.files or "bet_lines.parquet").count(),
    "stream-activity": lambda s, a: bet_stream.maintain_bet_state(s, a.data, a.out, a.files or "bets.parquet"),
    "stream-markets": lambda s, a: market_windows.maintain_market_windows(s, a.data, a.out, a.files or "bets.parquet"),
    "rolling-features": lambda s, a: scheduled.write_rolling_features(s, a.data, a.out),
    "study": lambda s, a: scheduled.write_study(s, a.data, a.out),
    "study-from-dumps": lambda s, a: scheduled.write_study_from_dumps(s, a.data, a.out),
    "ordered-bets": lambda s, a: scheduled.write_ordered_bets(s, a.data, a.out),
}


def _instant(date: str) -> int:
    return int(dt.datetime.fromisoformat(date).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="marketlens")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--data", required=True, help="folder with the input tables")
    p.add_argument("--out", required=True, help="folder for the output tables")
    p.add_argument("--strict", action="store_true", help="fail on feature integrity violations")
    p.add_argument("--as-of", type=_instant, help="build the features of this past date, UTC (YYYY-MM-DD)")
    p.add_argument("--batch", help="folder with the newly arrived tables, for merges")
    p.add_argument("--files", help="pattern of the files to stream, instead of one table")
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = p.parse_args(argv)
    if args.job.startswith("merge-") and not args.batch:
        p.error("merges need --batch")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args)
    print(json.dumps({"job": args.job, "result": result}, default=str))


if __name__ == "__main__":
    main()
