"""Command line: ``python -m tallyframe JOB ARGS...`` (or through spark-submit).

Jobs and their arguments::

    word-count        INPUT COUNTS RANKED         (with --long after the name, RANKED has one line per word)
    word-length       INPUT OUTPUT
    toronto-outcome   INPUT COUNTS RANKED
    ontario-acquisition INPUT COUNTS RANKED
    ontario-report    INPUT OUTPUT
    players           INPUT COUNTS RANKED
    valuation         INPUT SUMS RANKED QUARANTINE
    dates-by-high     INPUT OUTPUT QUARANTINE
    count-field       INPUT COUNTS RANKED FIELD   (comma-separated lines; FIELD counts from 0)
    count-csv-field   INPUT COUNTS RANKED FIELD   (quoted CSV)
    count-fields      INPUT OUTPUT FIELD...       (comma-separated lines; one row per combination)
    case-history      INPUT SIGHTINGS HISTORY     (adds the extracts in INPUT to the table SIGHTINGS)
    extract-audit     INPUT OUTPUT                (new, repeated and corrected records per extract)
    nowcast           INPUT OUTPUT DATE           (cases per day as expected once all are reported)

Line 1 of each CSV file is its header; ``--no-header`` after the job's name says
that there is none.

Streams over a landing folder of line files (each run processes what has
landed since the last run, then stops; keep CHECKPOINT between runs):

    stream-words      SOURCE OUTPUT CHECKPOINT
    stream-outcomes   SOURCE OUTPUT CHECKPOINT
    stream-weekly     SOURCE OUTPUT LATE CHECKPOINT
    stream-valuation  SOURCE OUTPUT QUARANTINE CHECKPOINT
    stream-highs      SOURCE OUTPUT CHECKPOINT
    stream-dashboard  SOURCE OUTPUT CHECKPOINT

Every batch output folder must not exist yet, except for SIGHTINGS.
"""

from __future__ import annotations

import sys

from tallyframe import session
from tallyframe.plans import case_trends, jobs, ontario, surveillance
from tallyframe.streaming import streams

JOBS = {
    "word-count": (jobs.word_count, 3),
    "word-length": (jobs.word_length_by_initial, 2),
    "toronto-outcome": (jobs.toronto_outcome, 3),
    "ontario-acquisition": (jobs.ontario_acquisition, 3),
    "ontario-report": (lambda spark, src, out: ontario.write_report(spark, jobs.line_table(spark, src), out), 2),
    "players": (jobs.players_by_nationality, 3),
    "valuation": (jobs.valuation, 4),
    "dates-by-high": (jobs.dates_by_high, 3),
    "count-field": (jobs.plain_field_job, 4),
    "count-csv-field": (jobs.quoted_field_job, 4),
    "count-fields": (jobs.count_fields, 3),
    "case-history": (lambda spark, src, seen, out: case_trends.load_history(spark, jobs.line_table(spark, src), seen, out), 3),
    "extract-audit": (lambda spark, src, out: surveillance.write_audit(spark, jobs.line_table(spark, src), out), 2),
    "nowcast": (lambda spark, src, out, day: surveillance.write_nowcast(spark, jobs.line_table(spark, src), out, day), 3),
    "stream-words": (streams.run_word_count, 3),
    "stream-outcomes": (streams.run_outcome_counts, 3),
    "stream-weekly": (streams.run_weekly_cases, 4),
    "stream-valuation": (streams.run_player_valuation, 4),
    "stream-highs": (streams.run_dates_by_high, 3),
    "stream-dashboard": (streams.run_dashboard, 3),
}

HEADED = {"toronto-outcome", "ontario-acquisition", "players", "valuation", "dates-by-high", "count-field", "count-csv-field", "count-fields"}
# jobs that take further arguments of the last kind
OPEN_ENDED = {"count-fields"}


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    options = {}
    if args[1:2] == ["--no-header"] and args[0] in HEADED:
        del args[1]
        options["header"] = False
    if args[:2] == ["word-count", "--long"]:
        del args[1]
        options["long"] = True
    given = len(args) - 1
    if not args or args[0] not in JOBS or given < JOBS[args[0]][1] or (given > JOBS[args[0]][1] and args[0] not in OPEN_ENDED):
        print(__doc__, file=sys.stderr)
        return 2
    job, _ = JOBS[args[0]]
    spark = session.build_session(f"tallyframe {args[0]}")
    result = job(spark, *args[1:], **options)
    print(f"{args[0]}: {result.count()} result rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
