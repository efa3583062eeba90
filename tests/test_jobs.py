"""End-to-end job tests with hand-computed expectations, mostly run through the CLI."""

import json
import os
import subprocess
import sys
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

import gaugeboard
from gaugeboard.cli import main
from gaugeboard.plans.games_sql import STANDINGS
from gaugeboard.signals.features import DailyFeatureTable
from gaugeboard.sources import catalog
from gaugeboard.sources.scratch_database import get_session_database
from gaugeboard.sources.tables import load_table, get_table_path
from gaugeboard.sports.leaderboards import (
    LeaderboardSpec,
    filter_eligible_players,
    build_leaderboards,
    build_single_leaderboard,
    count_stars_by_team,
)
from gaugeboard.sports.standings import SeasonTallyTable
from tests.support import assert_same_rows, collect_rows, run_duckdb_query, table

LOGGER_FILES = {
    "sub/a.txt": "Time\tX\n144800.0\t3\n144800.5\t-4\textra\n094800.0\t99\n",
    "b.txt": "144900.0\t-2\n145800.0\t0\n1st\n145800.5\tOVER",
    "c.txt": "145000.0\t5\n\n145000.5\t7\n",
}
SLOT_EIGHT = (8.0, -1 / 3, -4.0, 3.0, (25 / 3) ** 0.5)
SLOT_NINE = (9.0, -2.0, -2.0, -2.0, 2.0)
GAMES = [
    (datetime(2019, 10, 1), "热火120-80湖人"),
    (datetime(2019, 10, 23), "湖人102-112快船"),
    (datetime(2019, 10, 23), "湖人102-112快船"),
    (datetime(2019, 11, 1), "76人107-93湖人"),
    (datetime(2019, 12, 31, 12), "快船99-7676人"),
    (datetime(2020, 1, 10), "湖人100-100热火"),
    (datetime(2020, 1, 11), "湖人-热火"),
    (datetime(2020, 2, 1), "湖人100-快船99"),
    (datetime(2020, 4, 1), "热火120-80快船"),
]


def run(*args, **options):
    """Invoke the CLI, converting keyword arguments to command-line options."""
    if "table" in options:
        options["temporary_catalog"] = True
    for name, value in options.items():
        args += (f"--{name.replace('_', '-')}",) + (() if value is True else (value,))
    main([str(arg) for arg in args])


@pytest.fixture
def loggers(spark, tmp_path):
    for name, text in LOGGER_FILES.items():
        (tmp_path / "loggers" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "loggers" / name).write_text(text)
    return {
        "folder": tmp_path / "loggers",
        "topic": "x",
        "topic_folder": tmp_path / "topics",
    }


@pytest.fixture
def database(spark):
    return get_session_database(spark)


@pytest.fixture
def target():
    return f"t_{uuid.uuid4().hex}"


def test_signal_chain_rerun_is_idempotent(
    spark, loggers, database, target, workspace, tmp_path
):
    readings_table = workspace.table("readings")
    export_options = {"jdbc_url": database.url, "target": target}
    for _ in range(2):
        run(
            "signal-chain",
            **loggers,
            table=readings_table,
            checkpoint=tmp_path / "run",
            **export_options,
        )
    assert_same_rows(
        database.read_table(spark, target),
        [(0.0, 6.0, 5.0, 7.0, 37**0.5), SLOT_EIGHT, SLOT_NINE],
    )
    assert collect_rows(
        spark.table(f"{readings_table}_bad_messages").select("payload", "error")
    ) == [("1st", "no_value")]
    assert collect_rows(
        spark.table(f"{readings_table}_bad_readings").select("raw_value", "error")
    ) == [("OVER", "raw_value")]


def test_commands_require_persistent_catalog(spark):
    with pytest.raises(SystemExit, match="needs a catalog that outlives it"):
        main(
            [
                "export-daily-features",
                "--table",
                "plant.readings",
                "--target",
                "plant.daily",
            ]
        )


def test_ingested_table_persists_across_processes(spark, loggers, tmp_path):
    def run_in_subprocess(arguments):
        command = [
            sys.executable,
            "-m",
            "gaugeboard",
            *arguments.split(),
            "--catalog-folder",
            "catalog",
        ]
        env_overrides = {
            "PYTHONPATH": os.path.dirname(gaugeboard.__path__[0]),
            "MASTER": "local[2]",
        }
        return subprocess.check_output(
            command,
            cwd=tmp_path,
            env=os.environ | env_overrides,
            text=True,
            timeout=600,
        )

    run("publish-files", **loggers)
    stream_args = "--topic-folder topics --topic-pattern x|y --checkpoint run --drain"
    run_in_subprocess(
        f"land-topics {stream_args} --database plant --table readings --by-day --origin first"
    )
    stdout = run_in_subprocess(
        "export-daily-features --table plant.readings --target plant.days"
    )
    assert "|first" in stdout and "|7|6|" in stdout.replace(" ", "")


@pytest.mark.parametrize(
    "setup",
    [
        {"boards": [{"metric": "dunks", "size": 3}]},
        {"boards": [{"metric": "points", "size": 0}]},
        {"start": "2021-01-01"},
        {"limits": {"mins": "many"}},
        {"aliases": {"": "x"}},
        {"season": 2019},
    ],
)
def test_invalid_config_is_rejected_before_any_write(spark, odd_dir, workspace, setup):
    with pytest.raises(SystemExit):
        run(
            "season-report",
            data=odd_dir,
            table=workspace.table("report"),
            setup=json.dumps(setup),
        )
    assert spark.catalog.listTables(workspace.database) == []


def test_config_uses_defaults_for_omitted_settings(spark, odd_dir, workspace):
    table_name = workspace.table("report")
    config = {"name": "one", "boards": [{"metric": "points", "size": 1}]}
    run("season-report", data=odd_dir, table=table_name, setup=json.dumps(config))
    report = spark.table(table_name).filter("setup = 'one'")
    assert_same_rows(
        report.select("place", "team", "wins", "games", "win_rate").dropna(),
        run_duckdb_query(odd_dir, STANDINGS),
    )
    assert report.agg(F.sum("stars")).first()[0] == 1
    assert (
        not spark.table(f"{table_name}_bad_games").isEmpty()
        and not spark.table(f"{table_name}_nameless_players").isEmpty()
    )


def test_publish_ingest_and_export_run_as_separate_jobs(
    spark, loggers, database, target, workspace, tmp_path, capsys
):
    run("publish-files", **loggers, stop_at_empty_line=True)
    assert "published 7 lines" in capsys.readouterr().out
    stream_options = {
        "topics": "x",
        "topic_folder": loggers["topic_folder"],
        "checkpoint": tmp_path / "run",
        "drain": True,
    }
    run("land-topics", **stream_options, database=workspace.database, table="readings")

    tables_before = spark.catalog.listTables(workspace.database)
    run("preview-features", table=workspace.table("readings"))
    assert "2.88675" in capsys.readouterr().out
    assert spark.catalog.listTables(workspace.database) == tables_before

    (tmp_path / "login").write_text(
        f"--jdbc-url={database.url}\n--jdbc-option=batchsize=2\n"
    )
    for _ in range(2):
        run(
            "export-features",
            f"@{tmp_path / 'login'}",
            table=workspace.table("readings"),
            target=target,
        )
    assert_same_rows(
        database.read_table(spark, target),
        [(0.0, 5.0, 5.0, 5.0, 5.0), SLOT_EIGHT, SLOT_NINE] * 2,
    )


def test_cli_prints_word_counts_and_streaming_results(
    spark, loggers, odd_dir, tmp_path, capsys
):
    run("publish-files", **loggers)
    stream_options = {"topic_folder": loggers["topic_folder"], "drain": True}
    run("count-words", **stream_options, consumer="me", checkpoint=tmp_path / "words")
    assert "1st" in capsys.readouterr().out
    run(
        "follow-topics",
        "slot-features",
        **stream_options,
        store=tmp_path / "slots",
        checkpoint=tmp_path / "first",
    )
    run("show-live", "slot-features", store=tmp_path / "slots")
    assert "2.88675" in capsys.readouterr().out
    file_stream_options = {"inbox": get_table_path(odd_dir, "games"), "drain": True}
    run(
        "follow-folder",
        "standings",
        **file_stream_options,
        store=tmp_path / "teams",
        checkpoint=tmp_path / "second",
    )
    run("show-live", "standings", store=tmp_path / "teams")
    assert "七六人" in capsys.readouterr().out


def test_star_counts_deduplicate_players_without_promoting_others(spark):
    players = table(
        spark,
        "team STRING, player STRING, appearances INT, starts INT, mins DOUBLE, points INT, fouls INT, rebounds INT",
        [
            ("A", "p1", 10, 10, 30.0, 30, 3, 5),
            ("B", "p2", 10, 10, 30.0, 25, 2, 4),
            ("C", "p3", 10, 10, 30.0, 25, 4, 3),
            ("C", "p1", 10, 10, 30.0, 10, 1, 2),
            ("A", "p4", 10, 10, 30.0, 5, None, 1),
            ("B", "p5", 5, 5, 10.5, 8, 5, 12),
            ("D", "p6", 4, 5, 30.0, 99, 0, 99),
            ("D", "p7", 10, 4, 30.0, 99, 0, 99),
            ("D", "p8", 10, 10, 10.0, 99, 0, 99),
        ],
    )
    eligible = filter_eligible_players(players)
    specs = [
        LeaderboardSpec("points", 2),
        LeaderboardSpec("fouls", 2, True),
        LeaderboardSpec("rebounds", 2),
    ]
    entries = [
        f"{row.team} {row.player}"
        for row in sorted(build_leaderboards(eligible, boards=specs).collect())
    ]
    assert entries == ["A p1", "B p2", "A p4", "C p1", "B p5", "A p1"]
    assert_same_rows(count_stars_by_team(eligible, boards=specs), [("A", 2), ("B", 2)])


@pytest.mark.parametrize("direction", [1, -1])
def test_large_table_leaderboards_are_exact_in_either_input_order(spark, direction):
    padded_id = format_string("%05d", "id")
    players = spark.range(20_000).select(
        padded_id.alias("team"),
        padded_id.alias("player"),
        (col("id") * direction).alias("x"),
    )
    for spec in (LeaderboardSpec("x", 50), LeaderboardSpec("x", 5, lowest=True)):
        ranked = build_leaderboards(players, boards=[spec]).select(
            "place", "team", "player", "metric_value"
        )
        assert_same_rows(ranked, collect_rows(build_single_leaderboard(players, spec)))


@pytest.mark.parametrize(
    "kind, name", [(DailyFeatureTable, "readings"), (SeasonTallyTable, "games")]
)
def test_incremental_load_is_idempotent(spark, odd_dir, workspace, kind, name):
    incremental_table = kind(spark, workspace.path("table"))
    batch = load_table(spark, odd_dir, name)
    assert incremental_table.apply(batch, 1) and incremental_table.apply(
        batch.filter(F.hash(*batch.columns) > 0), 2
    )
    rows_before = collect_rows(incremental_table.read())
    reopened = kind(spark, workspace.path("table"))
    assert not reopened.apply(batch, 1) and not reopened.apply(batch, 2)
    assert_same_rows(reopened.read(), rows_before)


def test_cli_lists_queries_and_scores_with_saved_model(
    spark, odd_dir, workspace, capsys
):
    run("list")
    assert "team_standings: Rank all teams" in capsys.readouterr().out
    run("query", "wear_regression", data=odd_dir, save_model=workspace.path("model"))
    run(
        "score",
        "wear",
        data=odd_dir,
        model=workspace.path("model"),
        output=workspace.path("scored"),
    )
    assert spark.read.parquet(workspace.path("scored")).columns == [
        "recording_id",
        "predicted_um",
    ]
