"""Jobs that write: failures leave every table as it was, and only changes are written."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from basketflow.plans import jobs, pipelines
from basketflow.sources import fs, list_files
from basketflow.sources.history import CandidateHistory
from basketflow.sources.serving_store import ServingSnapshots
from basketflow.sources.versions import ChangedMeanwhile, Versions, publish
from tests.helpers import assert_same_bag, table
from tests.test_golden import AS_OF, DAY, LINES, MODEL, NEXT, OLD, ORDERS, PRODUCTS
from tests.test_history_store import ROWS, hist, parts


def lists(spark, *rows):
    return spark.createDataFrame(rows, "customer_id long, recommends string")


def fail(*args, **kwargs):
    raise OSError("made up for the test")


def stop_writing_versions(patch, after):
    """Let ``after`` version files be written and fail at the next."""
    write, written = fs.write_new, []

    def once_more(spark, path, text):
        if len(written) == after:
            fail()
        written.append(path)
        write(spark, path, text)

    patch.setattr(fs, "write_new", once_more)


def lines_of(spark, folder):
    return sorted(r.value for r in spark.read.text(folder).collect())


@pytest.mark.parametrize("broken", ["export", "first version file", "second version file"])
def test_failed_night_changes_nothing_and_reruns_once(spark, tmp_path, monkeypatch, broken):
    inputs = pipelines.Inputs(table(spark, "shop_orders", ORDERS), table(spark, "order_lines", LINES),
                              table(spark, "products", PRODUCTS), table(spark, "item_model", MODEL))
    history = CandidateHistory.create(spark, str(tmp_path / "history"), table(spark, "candidate_history", ROWS))
    store = ServingSnapshots(spark, str(tmp_path / "serving"), base=table(spark, "serving", [(1, 1, "99", 0, OLD)]))
    root = str(tmp_path / "lists")
    folder = list_files.export_lists(spark, lists(spark, (8, "1,2")), root, DAY, NEXT)

    def run(work):
        return pipelines.daily_run(spark, inputs, history, store, root, AS_OF, str(tmp_path / work))

    with monkeypatch.context() as patch:
        if broken == "export":
            patch.setattr(list_files, "list_lines_text", fail)
        else:
            stop_writing_versions(patch, after=["first version file", "second version file"].index(broken))
        with pytest.raises(OSError, match="made up"):
            run("first")
    assert history.read().count() == len(ROWS)
    assert lines_of(spark, folder) == ["8\t1,2"]
    assert store.versions() == []
    run("second")
    assert history.read().count() == len(ROWS) + 11
    assert lines_of(spark, folder) == ["1\t20,30,40", "2\t10,20,30,40", "4\t30,40"]
    assert store.versions() == [1]


@pytest.mark.parametrize("job", ["append", "rewrite_days", "delete_time_range"])
def test_stopped_history_job_changes_nothing(spark, tmp_path, monkeypatch, job):
    """Stopped after its rows are written, a job leaves the old history; run again, it
    takes effect once."""
    new = table(spark, "candidate_history", [hist(5, 26, "2025-03-05 03:00:00")])
    history = CandidateHistory.create(spark, str(tmp_path / "history"), table(spark, "candidate_history", ROWS))
    before = history.read().collect()
    run = {"append": lambda: history.append(new),
           "rewrite_days": lambda: history.rewrite_days([dt.date(2025, 3, 4), dt.date(2025, 3, 5)], lambda old: new),
           "delete_time_range": lambda: history.delete_time_range(dt.datetime(2025, 3, 4), dt.datetime(2025, 3, 6))}[job]
    with monkeypatch.context() as patch:
        stop_writing_versions(patch, after=0)
        with pytest.raises(OSError, match="made up"):
            run()
    assert_same_bag(history.read().collect(), before)
    run()
    assert history.read().count() == {"append": len(ROWS) + 1, "rewrite_days": 4, "delete_time_range": 3}[job]


def test_tables_change_together_or_not_at_all(spark, tmp_path, monkeypatch):
    """Wherever a publish of three tables stops, readers find all old or all new."""
    tables = [Versions(spark, str(tmp_path / name)) for name in "abc"]
    publish(*[t.change("old", 0) for t in tables])
    for written in range(3):
        with monkeypatch.context() as patch:
            stop_writing_versions(patch, after=written)
            with pytest.raises(OSError, match="made up"):
                publish(*[t.change("lost", 1) for t in tables])
        assert [t.newest() for t in tables] == [(1, "old")] * 3
    stale = tables[1].change("stale", 1)
    publish(*[t.change("new", 1) for t in tables])
    assert [t.newest() for t in tables] == [(2, "new")] * 3
    with pytest.raises(ChangedMeanwhile):
        publish(tables[0].change("x", 2), stale)
    assert [t.newest() for t in tables] == [(2, "new")] * 3


def test_failed_replacement_keeps_earlier_lists(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "lists")
    folder = list_files.export_lists(spark, lists(spark, (1, "5")), root, DAY, NEXT)
    move = fs.move

    def no_new_output(spark, src, dst):
        if "_staging" in src:
            raise OSError("made up for the test")
        move(spark, src, dst)

    with monkeypatch.context() as patch:
        patch.setattr(fs, "move", no_new_output)
        with pytest.raises(OSError, match="made up"):
            list_files.export_lists(spark, lists(spark, (2, "6")), root, DAY, NEXT)
    assert lines_of(spark, folder) == ["1\t5"]
    list_files.export_lists(spark, lists(spark, (2, "6")), root, DAY, NEXT)
    assert lines_of(spark, folder) == ["2\t6"]


def test_history_on_a_base_writes_only_changed_days(spark, tmp_path):
    rows = table(spark, "candidate_history", ROWS)
    history = CandidateHistory(spark, str(tmp_path / "changes"), base=rows)
    copied = CandidateHistory.create(spark, str(tmp_path / "copy"), rows)
    new = table(spark, "candidate_history", [hist(5, 26, "2025-03-05 03:00:00")])
    for h in (history, copied):
        assert h.partitions() == [dt.date(2025, 3, d) for d in (4, 5, 6)]
        h.append(new)
        h.delete_time_range(dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 5, 2, 30))
        h.delete_time_range(dt.datetime(2025, 3, 6), dt.datetime(2025, 3, 7))
        assert h.partitions() == [dt.date(2025, 3, d) for d in (4, 5)]
    assert_same_bag(history.read().collect(), copied.read().collect())
    assert history.read().count() == 4
    assert parts(history) == ["batch_date=2025-03-05"]


def test_loaded_inputs_are_written_with_what_was_set_aside(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    read = spark.read.parquet

    root = str(tmp_path / "orders")
    assert_same_bag(jobs.load_shop_orders(spark, folder, root).collect(),
                    jobs.ingest_shop_orders(spark, folder).collect())
    aside = read(f"{root}/quarantine")
    assert {r.reason for r in aside.select("reason").distinct().collect()} <= {"null_key", "conflict"}
    assert aside.join(read(f"{root}/clean"), "order_id", "left_semi").count() == 0

    root = str(tmp_path / "lines")
    tagged = jobs.load_order_lines(spark, folder, root)
    assert_same_bag(tagged.collect(), jobs.ingest_order_lines(spark, folder).collect())
    assert read(f"{root}/table=clean").count() == tagged.filter("reason is null").count()
    assert read(f"{root}/table=quarantine").filter("reason is null").count() == 0

    root = str(tmp_path / "model")
    checked = jobs.load_item_model(spark, folder, root)
    assert sum(r.rows for r in read(f"{root}/report").collect()) == checked.count()


def test_ranked_lists_are_exported_and_published(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    ranked = jobs.rank_and_export(spark, folder, lists_root=str(tmp_path / "lists"))
    assert_same_bag(ranked.collect(), jobs.rank_recommendations(spark, folder).collect())
    (written,) = os.listdir(tmp_path / "lists")
    assert lines_of(spark, str(tmp_path / "lists" / written)) == sorted(
        f"{r.customer_id}\t{r.recommends}" for r in ranked.collect())
    published = jobs.publish_ranked_lists(spark, folder)
    assert_same_bag(published.collect(), jobs.publish_from_history(spark, folder).collect())
