import pytest

from gatewright import Ledger
from gatewright.llm.stages import StageResults
from tests.support import SimulatedCrash, interrupt_next_commit, collect_values


def append_input(folder, start, stop):
    # The second column's name collides with Spark's hidden file metadata column.
    df = folder.spark.range(start, stop, numPartitions=1).selectExpr(
        "id", "'own' AS _metadata"
    )
    df.write.parquet(str(folder / "input"), mode="append")


def run(folder):
    """Run a two-stage pipeline and return its output and the names of the stages computed rather than reused."""
    source_df = folder.spark.read.parquet(str(folder / "input"))
    computed_stages = []
    results = StageResults(folder / "results", [source_df])
    even_df = results.get(
        "even", lambda: computed_stages.append("even") or source_df.where("id % 2 = 0")
    )
    squares_df = results.get(
        "squares",
        lambda: computed_stages.append("squares")
        or even_df.selectExpr("id * id AS id"),
    )
    return collect_values(squares_df, "id"), computed_stages


def test_interrupted_run_resumes_from_first_incomplete_stage(folder, monkeypatch):
    append_input(folder, 0, 5)
    interrupt_next_commit(monkeypatch, "squares")
    with pytest.raises(SimulatedCrash):
        run(folder)
    assert run(folder) == ([0, 4, 16], ["squares"])
    assert run(folder) == ([0, 4, 16], [])
    assert collect_values(Ledger(folder / "results").table("even").read(), "id") == [
        0,
        2,
        4,
    ]


def test_changed_input_files_invalidate_stage_results(folder, monkeypatch):
    append_input(folder, 0, 0)
    assert run(folder) == ([], ["even", "squares"])
    append_input(folder, 0, 3)
    assert run(folder) == ([0, 4], ["even", "squares"])
    append_input(folder, 3, 5)
    interrupt_next_commit(monkeypatch, "squares")
    with pytest.raises(SimulatedCrash):
        run(folder)
    assert run(folder) == ([0, 4, 16], ["squares"])
