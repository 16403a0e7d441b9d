"""Command-line jobs on a lake written from the fixture."""

from shoplake.__main__ import main
from shoplake.operators.rollup import build_rollup
from shoplake.sources.lake import write_lake
from shoplake.sources.warehouse import write_facts, write_rollup
from tests.fixtures import golden_facts, lake_rows


def test_load_summary_and_compact(spark, workdir, capsys):
    write_lake(lake_rows(spark), f"{workdir}/lake")
    paths = ["--lake", f"{workdir}/lake", "--facts", f"{workdir}/facts", "--rollup", f"{workdir}/rollup"]
    assert main(["load-day", *paths, "--date", "2026-10-05"]) == 0
    assert "sent 70, loaded 70, in rollup 70" in capsys.readouterr().out
    assert main(["load-day", *paths, "--date", "2026-10-08"]) == 1
    assert main(["backfill", *paths, "--start", "2026-10-05", "--as-of", "2026-10-09"]) == 0
    out = capsys.readouterr().out
    statuses = [line.split("|")[2].strip() for line in out.splitlines() if line.startswith("|2026-")]
    assert statuses == ["loaded", "loaded", "loaded", "skipped"]
    assert main(["compact", "--rollup", f"{workdir}/rollup"]) == 0
    assert main(["summary", "--rollup", f"{workdir}/rollup", "--date", "2026-10-05"]) == 0
    assert "52002.50" in capsys.readouterr().out


def table(text: str) -> list[list[str]]:
    """The rows of a printed table that begin with a date."""
    return [[cell.strip() for cell in line.split("|")[1:-1]] for line in text.splitlines() if line.startswith("|2026-")]


def test_reports_on_stored_tables(spark, workdir, capsys):
    facts, rollup, lake = (f"{workdir}/{name}" for name in ("facts", "rollup", "lake"))
    write_facts(golden_facts(spark), facts)
    write_rollup(build_rollup(golden_facts(spark)), rollup)
    write_lake(lake_rows(spark), lake)
    assert main(["daily-users", "--rollup", rollup]) == 0
    assert table(capsys.readouterr().out) == [["2026-10-05", "3"], ["2026-10-06", "1"], ["2026-10-07", "1"]]
    assert main(["funnel", "--rollup", rollup]) == 0
    assert table(capsys.readouterr().out)[0] == ["2026-10-05", "3", "1", "3", "33.3", "300.0"]
    assert main(["category-revenue", "--rollup", rollup]) == 0
    assert table(capsys.readouterr().out)[1] == ["2026-10-05", "books", "200.25", "2", "1", "100.12"]
    assert main(["availability", "--lake", lake, "--start", "2026-10-07", "--end", "2026-10-08"]) == 0
    assert table(capsys.readouterr().out) == [["2026-10-07", "1", "true"], ["2026-10-08", "0", "false"]]
    assert main(["reconcile", "--facts", facts, "--rollup", rollup]) == 0
    write_rollup(build_rollup(golden_facts(spark)).where("event_date = '2026-10-07'"), rollup, mode="append")
    assert main(["reconcile", "--facts", facts, "--rollup", rollup]) == 1


def test_compact_stream(spark, workdir, capsys):
    from shoplake.streaming.rollup_stream import append_partial_rollup, read_partial_rollup
    from shoplake.operators import metrics

    facts = golden_facts(spark)
    store = f"{workdir}/partials"
    append_partial_rollup(facts.where("event_date = '2026-10-05'"), store, 0, "s")
    append_partial_rollup(facts.where("event_date <> '2026-10-05'"), store, 1, "s")
    want = [tuple(r) for r in metrics.daily_summary(read_partial_rollup(spark, store)).collect()]
    assert main(["compact-stream", "--store", store]) == 0
    assert capsys.readouterr().out.strip() == "merged 2 batches"
    assert [tuple(r) for r in metrics.daily_summary(read_partial_rollup(spark, store)).collect()] == want
