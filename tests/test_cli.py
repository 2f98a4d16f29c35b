"""Test the command-line interface."""

import pyarrow.parquet as pq
import pytest

from authrisk.cli import main
from authrisk.sources.store import Store
from tests.compare import collect_column
from tests.made_up import MONDAY, write_input_table, write_input_tables

ACTIONS = [(seq, 1, 1, code, MONDAY) for seq, code in enumerate([1, 2, 4, 6])]


def test_reads_thresholds_from_options_or_stored_config(spark, tmp_path, capsys):
    configs = [
        ("strict", None, 0.0, 0.2, 0.1, 60),
        ("swapped", None, 0.9, 0.2, 0.1, 60),
    ]
    input_dir = write_input_tables(
        tmp_path / "input", session_events=ACTIONS, engine_configs=configs
    )
    store_dir = f"{tmp_path}/store"
    command = [
        "run",
        "score_session_events",
        "--input",
        input_dir,
        "--output",
        store_dir,
    ]

    def run_and_get_decisions(*options):
        main([*command, *options])
        return collect_column(
            Store(spark, store_dir).read("session_decisions"), "decision"
        )

    assert run_and_get_decisions("--mfa", "0.2", "--block", "0.6") == [
        "ALLOW",
        *["MFA_REQUIRED"] * 2,
        "BLOCK",
    ]
    assert run_and_get_decisions("--config", "strict") == [
        "MFA_REQUIRED",
        *["BLOCK"] * 3,
    ]
    with pytest.raises(ValueError, match="thresholds_swapped"):
        main([*command, "--config", "swapped"])

    main(["show", store_dir])
    main(["show", store_dir, "session_decisions", "--version", "1"])
    stdout = capsys.readouterr().out
    assert (
        "version 2" in stdout
        and "session_events_quarantine" in stdout
        and "ALLOW" in stdout
    )


@pytest.mark.parametrize(
    "options",
    [["--mfa", "0.7", "--block", "0.4"], ["--decay-rate", "10"], ["--capacity", "-1"]],
)
def test_invalid_settings_exit_before_writing_output(tmp_path, options):
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "replay_engine_profiles",
                "--input",
                "nowhere",
                "--output",
                f"{tmp_path}/store",
                *options,
            ]
        )
    assert not (tmp_path / "store").exists()


def test_rule_based_scoring_requires_only_logins_table(spark, tmp_path):
    write_input_table(
        tmp_path / "logins.parquet", "logins", [(1, 1, MONDAY, 5, 0, 5, 0)]
    )
    path_args = ["--input", str(tmp_path), "--output", f"{tmp_path}/store"]
    main(["run", "score_logins_without_model", *path_args, "--timezone", "Asia/Tokyo"])
    assert collect_column(
        Store(spark, tmp_path / "store").read("login_decisions"), "rule_score"
    ) == pytest.approx([0.35])


def test_stream_resumes_from_backfill_and_rate_limits_by_custom_key(spark, tmp_path):
    logins = [(seq, 1, MONDAY, seq % 3, 0, 5, 0) for seq in range(5)]
    write_input_table(tmp_path / "logins.parquet", "logins", logins[:2])
    path_args = [
        "--input",
        str(tmp_path),
        "--landing",
        f"{tmp_path}/landing",
        "--output",
        f"{tmp_path}/store",
    ]
    command = [
        "stream",
        "limit_rate",
        *path_args,
        "--until-idle",
        "--limit-by",
        "device_hash",
        "--capacity",
        "1",
    ]
    main([*command, "--backfill", "logins"])
    write_input_table(tmp_path / "landing/logins/live.parquet", "logins", logins[2:])
    main(command)
    assert (
        collect_column(
            Store(spark, tmp_path / "store").read("marked_requests"), "allowed"
        )
        == [True] * 3 + [False] * 2
    )


def test_query_result_is_written_as_parquet(spark, tmp_path):
    main(
        [
            "query",
            "latest_risk",
            "--input",
            write_input_tables(tmp_path, session_events=ACTIONS),
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert pq.read_table(tmp_path / "result")["risk_level"].to_pylist() == ["HIGH"]


@pytest.mark.parametrize("command", ["run", "stream", "query"])
def test_help_describes_every_choice(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and "score_logins" in capsys.readouterr().out
