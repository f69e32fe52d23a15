from datetime import date

import pytest

from tallyhouse import cli
from tallyhouse.functions.days import Period
from tallyhouse.sinks.delivery import HttpSender
from tests.builders import write_tables
from tests.comparing import assert_rows


def test_cli_options_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    search_args = parse_args(
        "invoice_line_search in --period 2025-01-01..2025-01-31 --ncms".split()
    )
    assert (search_args.period, search_args.ncms) == (
        Period(date(2025, 1, 1), date(2025, 1, 31)),
        [],
    )
    assert "cfops" not in search_args
    # The URL is a test placeholder.
    delivery_args = parse_args(
        "invoice_archive_delivery in --send https://receiver.invalid".split()
    )
    assert delivery_args.send == HttpSender("https://receiver.invalid")
    with pytest.raises(SystemExit):
        parse_args("voucher_policy_comparison in --rate-rise much".split())


def test_job_applies_policy_option_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    data_dir = write_tables(
        tmp_path / "in",
        employees=[("1", "7", "", "A SP")],
        union_calendar=[(2, "A SP", "20")],
        state_rates=[(1, "São Paulo", "10")],
    )
    output_path = str(tmp_path / "saved")
    cli.main(
        [
            "voucher_cost_rollup",
            data_dir,
            "--employer-share",
            "0.75",
            "--save",
            output_path,
        ]
    )
    shares_df = spark.read.parquet(output_path).select(
        "employer_amount", "employee_amount"
    )
    assert_rows(shares_df.distinct(), [(150, 50)])
