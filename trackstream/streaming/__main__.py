"""Run the streaming job from the command line.

    python -m trackstream.streaming --input /landing/raw --output /output \\
        [--checkpoints /chk] [--no-console] [--once]
    spark-submit --py-files trackstream.zip trackstream/streaming/__main__.py --input ... --output ...

Without ``--once`` the three queries keep running and take each new file as
it lands; with it, every file present is processed and the job stops.
"""

from __future__ import annotations

import argparse

from trackstream.session import build_session
from trackstream.streaming.pipeline import run_fix_analysis, start_fix_analysis


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Processed fixes and window statistics from landed fix files")
    parser.add_argument("--input", required=True, help="folder of landed JSON fix files")
    parser.add_argument("--output", required=True, help="folder for processed/ and statistics/")
    parser.add_argument("--checkpoints", default=None, help="checkpoint root (default <output>/_checkpoints)")
    parser.add_argument("--no-console", action="store_true", help="do not print the monitor view")
    parser.add_argument("--once", action="store_true", help="process the files present, then stop")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    args = parser.parse_args(argv)

    spark = build_session(app_name="trackstream-fix-analysis")
    if args.once:
        run_fix_analysis(spark, args.input, args.output, args.checkpoints, console=not args.no_console,
                         max_files_per_trigger=args.max_files_per_trigger)
        return
    job = start_fix_analysis(spark, args.input, args.output, args.checkpoints, console=not args.no_console,
                             max_files_per_trigger=args.max_files_per_trigger)
    try:
        job.await_termination()
    except KeyboardInterrupt:
        job.stop()


if __name__ == "__main__":
    main()
