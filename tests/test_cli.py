"""Tests for the settings file and the CLI. Hosts, credentials and the access key are dummy values."""

from pathlib import Path

import pytest

from tests.support import assert_rows_equal, time_at, document, messages
from tradewind.cli import main
from tradewind.plans.messages.delivery import consumer_lag
from tradewind.registry import discover_queries
from tradewind.settings import Settings, SettingsError
from tradewind.sources.topics import KafkaTopics

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "feed.example.toml"


@pytest.fixture
def settings_file(tmp_path, workspace):
    path = tmp_path / "feed.toml"

    def write_settings(text=""):
        path.write_text(
            f'[workspace]\nnamespace = "{workspace.namespace}"\nfolder = "{workspace.folder}"\n{text}'
        )
        return str(path)

    return write_settings


def test_example_settings_configure_kafka_and_two_databases(
    spark, workspace, monkeypatch
):
    for env_prefix in ("MYSQL", "POSTGRES"):
        for name, value in {
            "HOST": "db",
            "PORT": "1",
            "DATABASE": "d",
            "USER": "u",
            "PASSWORD": "made-up$1",
        }.items():
            monkeypatch.setenv(f"{env_prefix}_{name}", value)
    monkeypatch.setenv("API_URL", "https://weather.example.invalid")
    monkeypatch.delenv("API_KEY", raising=False)
    overrides = {
        "workspace": {"namespace": workspace.namespace, "folder": workspace.folder}
    }
    settings = Settings({**Settings.read(EXAMPLE_SETTINGS_PATH).sections, **overrides})

    deployment = settings.deployment(spark)
    assert isinstance(deployment.topics, KafkaTopics)
    assert [
        (
            route.cadence_seconds,
            route.destination.url,
            route.destination.measure_type,
            route.destination.password,
        )
        for route in deployment.routes
    ] == [
        (10, "jdbc:mysql://db:1/d", "float", "made-up$1"),
        (30, "jdbc:postgresql://db:1/d", "double", "made-up$1"),
    ]

    with pytest.raises(SettingsError, match="API_KEY"):
        settings.service()
    monkeypatch.setenv("API_KEY", "made-up-key")
    assert (settings.service().client.access_key, settings.service().max_in_flight) == (
        "made-up-key",
        40,
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[topic]", "Unknown sections"),
        ("[topics]\nfiles = 3", r"\[topics\].*files"),
        ("[routes.west_asia]", "No country belongs"),
        ('[routes.east_asia]\nurl = "jdbc:other://db"', "must begin with"),
        ('[countries]\nIN = { name = "India" }', r"\[countries.IN\].*topic"),
        (
            '[countries]\nA = { name = "", topic = "a-b" }\nB = { name = "", topic = "A.b" }',
            "share their tables",
        ),
        ("no settings", "Cannot read"),
    ],
)
def test_invalid_settings_exit_with_error_message(settings_file, text, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["--settings", settings_file(text), "check"])


def test_configured_countries_get_their_own_routes(spark, deployment, settings_file):
    path = settings_file(
        '[countries]\nIN = { name = "India", topic = "weather.south-asia" }'
    )
    deployment.topics.replay(
        messages(spark, [document("Pune", "IN")], "weather.south-asia")
    )
    main(["--settings", path, "load", "--once", "--start", "earliest"])
    stored_df = Settings.read(path).deployment(spark).stored_rows()
    assert_rows_equal(
        stored_df.select("topic", "country"), [("weather.south-asia", "India")]
    )


def test_lists_every_query_with_description(capsys):
    main(["queries"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == sorted(discover_queries())
