"""Tests for release publishing, row replacement, key constraints and mart maintenance."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmill.datatypes import BIGINT, INT, TEXT, schema_of
from starmill.mart.constraints import (
    ConstraintViolation,
    build_constraint_report,
    validate_and_publish,
)
from starmill.mart.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_INTERNET_SALES,
    MART_TABLES,
    Table,
)
from starmill.mart.store import Mart, StaleDraftError
from starmill.parallel import run_together
from starmill.plans import upkeep
from starmill.scratch import create_scratch_folder, scratch_scope
from tests.helpers import make_df, collect_rows

NOTES_TABLE = Table(
    "notes",
    schema_of(sk=BIGINT, id=INT, year=INT, text=TEXT),
    surrogate="sk",
    partition="year",
)


def notes(mart, *rows):
    return make_df(mart.spark, "id int, year int, text string", rows)


def content(release):
    return collect_rows(release.read(NOTES_TABLE).drop("sk"))


@pytest.fixture
def first(mart):
    """Publish an initial release with one file per row."""
    df = notes(mart, (1, 2011, "a"), (2, 2012, "b"), (3, 2012, "c"), (4, None, "d"))
    draft = mart.draft()
    draft.append(NOTES_TABLE, df.repartitionByRange(4, "id"))
    return draft.publish()


def replace_and_publish(mart, ids, *rows):
    draft = mart.draft()
    draft.replace(
        NOTES_TABLE, notes(mart, *rows), make_df(mart.spark, "id int", zip(ids))
    )
    return draft.publish()


def test_draft_is_not_visible_until_published(mart, first):
    draft = mart.draft()
    reader = Mart(mart.spark, mart.root)
    draft.overwrite(NOTES_TABLE, notes(mart, (9, 2013, "z")))
    assert content(draft) == [(9, 2013, "z")]
    assert content(reader.latest()) == content(first)
    draft.publish()
    assert content(reader.latest()) == [(9, 2013, "z")]
    assert len(content(reader.release(first.number))) == 4


def test_publish_rejects_stale_concurrent_draft(mart):
    first_draft = mart.draft()
    stale_draft = mart.draft()
    first_draft.publish()
    with pytest.raises(StaleDraftError):
        stale_draft.publish()


def test_replace_upserts_and_deletes_rows_without_rewriting_unaffected_files(
    mart, first
):
    second = replace_and_publish(
        mart, [1, 2, 4, 5], (2, 2013, "moved"), (5, None, "new")
    )
    assert content(second) == [(2, 2013, "moved"), (3, 2012, "c"), (5, None, "new")]
    assert second.folders(NOTES_TABLE, [2011]) == []
    assert collect_rows(first.unshared_rows(NOTES_TABLE, second), "id") == [
        (1,),
        (2,),
        (4,),
    ]
    assert collect_rows(second.unshared_rows(NOTES_TABLE, first), "id") == [(2,), (5,)]

    third = replace_and_publish(mart, [3])
    assert content(third) == [(2, 2013, "moved"), (5, None, "new")]
    assert third.stored(NOTES_TABLE).superseded == []
    assert collect_rows(second.unshared_rows(NOTES_TABLE, third), "id") == [(3,)]


def test_replace_rewrites_only_files_with_retained_rows(mart, monkeypatch):
    draft, input_files = mart.draft(), []
    initial_df = notes(
        mart, (1, 2011, "a"), (1, 2011, "b"), (2, 2012, "c"), (None, 2012, "d")
    )
    draft.append(NOTES_TABLE, initial_df.coalesce(1))
    original_append = draft.append

    def spy_append(table, df):
        input_files.extend(df.inputFiles())
        return original_append(table, df)

    monkeypatch.setattr(draft, "append", spy_append)
    draft.replace(
        NOTES_TABLE,
        notes(mart, (1, 2011, "z")),
        make_df(mart.spark, "id int", zip([1, 2, 2])),
    )
    assert content(draft) == [(None, 2012, "d"), (1, 2011, "z")]
    assert [file.split("/")[-2] for file in input_files] == ["part=2012"]


def test_replace_where_keeps_rows_when_condition_is_null(mart, first):
    draft = mart.draft()
    draft.replace_where(NOTES_TABLE, notes(mart, (7, 2012, "g")), F.col("year") == 2012)
    assert content(draft) == [(1, 2011, "a"), (4, None, "d"), (7, 2012, "g")]


def test_surrogate_keys_are_preserved_by_compaction_and_not_reused_after_restore(
    mart, first
):
    compacted = upkeep.compact(mart, NOTES_TABLE, [2012])
    assert collect_rows(compacted.read(NOTES_TABLE)) == collect_rows(
        first.read(NOTES_TABLE)
    )
    assert len(compacted.read(NOTES_TABLE, [2012]).inputFiles()) == 1

    rolled_back = replace_and_publish(mart, [5], (5, 2012, "e"))
    assert content(upkeep.restore(mart, first.number)) == content(first)
    ((new_sk,),) = collect_rows(
        replace_and_publish(mart, [6], (6, 2012, "f"))
        .read(NOTES_TABLE)
        .filter("id = 6"),
        "sk",
    )
    assert (new_sk,) > max(collect_rows(rolled_back.read(NOTES_TABLE), "sk"))


def test_finds_unreferenced_folders_from_expired_releases_and_abandoned_drafts(
    mart, first
):
    mart.draft().append(NOTES_TABLE, notes(mart, (8, 2012, "abandoned")))
    latest = upkeep.compact(mart, NOTES_TABLE)
    assert len(upkeep.find_unreferenced_folders(mart, keep=2)) == 1
    unreferenced = upkeep.find_unreferenced_folders(mart, keep=1)
    assert len(unreferenced) == 2
    assert not any(
        folder in file
        for folder in unreferenced
        for file in latest.read(NOTES_TABLE).inputFiles()
    )


def test_apply_once_skips_replayed_batches(mart):
    for batch_id in (0, 0, 1, 0):
        mart.apply_once(
            "feed",
            batch_id,
            lambda draft: draft.append(NOTES_TABLE, notes(mart, (1, 1, ""))),
        )
    assert len(content(mart.latest())) == 2


def test_missing_tables_are_created_once_with_declared_schemas(mart):
    assert mart.create_missing(MART_TABLES) == [table.name for table in MART_TABLES]
    assert mart.create_missing(MART_TABLES) == []
    release = mart.latest()
    assert release.number == 1
    assert all(release.read(table).schema == table.schema for table in MART_TABLES)


@pytest.mark.parametrize(
    "table, rows, column, rule",
    [
        (DIM_PRODUCT, [{"product_pk": 1}] * 2, "product_pk", "unique"),
        (DIM_PRODUCT, [(5, 1), (5, 2)], "product_sk", "unique"),
        (DIM_DATE, [{"date_key": 20120101}], "date_actual", "not_null"),
        (
            DIM_CUSTOMER,
            [{"customer_pk": 1, "is_current": True}] * 2,
            "customer_pk",
            "unique",
        ),
        (DIM_CUSTOMER, [{"is_current": False}], "customer_pk", "not_null"),
        (FACT_INTERNET_SALES, [{"product_sk": 3}, {}], "product_sk", "foreign_key"),
    ],
)
def test_constraint_violation_blocks_publish(mart, table, rows, column, rule):
    draft = mart.draft()
    draft.append(table, make_df(mart.spark, table.schema, rows))
    with pytest.raises(
        ConstraintViolation, match=f"{table.name}.{column}: 1 values break {rule}"
    ):
        validate_and_publish(draft, members_kept=True)
    assert mart.latest().number == 0
    violations_df = build_constraint_report(draft, [table]).filter("NOT passed")
    assert collect_rows(violations_df, "key_column", "rule", "violations") == [
        (column, rule, 1)
    ]


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = Path(create_scratch_folder(spark))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        scoped_folder = Path(
            run_together(spark, {"step": lambda: create_scratch_folder(spark)})["step"]
        )
        assert scoped_folder.exists()
        run_together(spark, {"step": lambda: 1 / 0})
    assert scoped_folder.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_folder.exists()
    assert not scoped_folder.exists()


def test_restore_rejects_release_missing_committed_feed_batches(mart, first):
    feed_release = mart.apply_once("inbox", 0, lambda draft: None)
    with pytest.raises(ValueError, match="lacks batches of the feeds inbox"):
        upkeep.restore(mart, first.number)
    assert upkeep.restore(mart, feed_release.number).number == feed_release.number + 1


def test_appending_already_published_key_violates_unique_constraint(mart):
    product_df = make_df(mart.spark, DIM_PRODUCT.schema, [{"product_pk": 1}])
    draft = mart.draft()
    draft.append(DIM_PRODUCT, product_df)
    draft.publish()
    draft = mart.draft()
    draft.append(DIM_PRODUCT, product_df)
    with pytest.raises(ConstraintViolation, match="product_pk: 1 values break unique"):
        validate_and_publish(draft, members_kept=True)
