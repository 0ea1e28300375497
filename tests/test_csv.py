"""Broken CSV lines are kept as they stand."""

from __future__ import annotations

from churnwise.sources.csv import load_csv_with_quarantine


def test_broken_lines_are_kept_with_their_reason(spark, tmp_path):
    """Lines made up for the test: quoted commas, empty last fields, several faults at once, and an open quotation mark."""
    sound = ['a1,3,"x, y"', "a2,,", 'a3,7,""', "a3,7,z"]
    broken = {"b1,3": "missing field", "b2,3,x,": "extra field", "b3,3,x,,,,": "extra field", "b4,3.5,x": "bad value",
              "b5,many": "missing field", 'b6,3,"open': "missing field", "b7, 3,x": "bad value"}
    (tmp_path / "in.csv").write_text("\n".join(["id,seats,note", *sound, "", *broken]) + "\n")
    loaded, quarantine = load_csv_with_quarantine(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), "id string, seats int, note string")
    assert sorted(((r.id, r.seats, r.note or "") for r in loaded.collect()), key=str) == [
        ("a1", 3, "x, y"), ("a2", None, ""), ("a3", 7, ""), ("a3", 7, "z")]
    assert {r.raw: r.reason for r in quarantine.collect()} == broken
    assert {r.id: r.field for r in quarantine.where("field is not null").collect()} == {"b4": "seats", "b7": "seats"}
