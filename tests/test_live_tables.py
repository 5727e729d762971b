"""Tests for the per-batch write cost of a live report's long-format tables."""

from resultframe.storage import loaded_table
from resultframe.streaming.reporting import LongTables
from tests.support.made_up import mark, make_record
from tests.support.tables import make_df


def test_new_batch_does_not_rewrite_full_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loaded_table, "FULL_PART_BYTES", 100)
    tables = LongTables(spark, tmp_path, "seq bigint")

    def add_batch(*seqs):
        records = [
            make_record(seq, "7", mark("B", "A"), mark("A", "F")) for seq in seqs
        ]
        tables.add(str(seqs), make_df(spark, "exam_records", records))
        return set(tmp_path.rglob("*.parquet"))

    assert add_batch(4, 2) < add_batch(3, 1)
    stored_marks = sorted(
        (row.seq, row.mark_pos, row.code) for row in tables.marks().collect()
    )
    assert stored_marks == [
        (seq, *pos_and_code) for seq in (1, 2, 3, 4) for pos_and_code in enumerate("BA")
    ]
