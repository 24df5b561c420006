"""The command line."""

from lodgeline.__main__ import available, main


def test_cli_lists_and_runs(spark, sf0001, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "bookings_enriched" in listed and "reject_null" in listed
    assert {"migrate_end_to_end", "parse_date", "routing_summary"} <= set(available())
    assert main(["routing_summary", sf0001, "--rows", "3"]) == 0
    assert "input_rows" in capsys.readouterr().out
