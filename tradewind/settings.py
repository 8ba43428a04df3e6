"""A feed's settings, read from a TOML file such as `feed.example.toml`.

Each section holds the arguments of the object that it describes. `${NAME}` in a text stands for an environment
variable and is looked up only when its section is used, so the loader needs no access key and the file no secrets.
"""

import os
import re
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tradewind.deployment import Deployment, Route
from tradewind.model import COUNTRIES, MEASURE_TYPE, Countries, Country
from tradewind.runtime import Result
from tradewind.sources.catalog import CatalogFiles
from tradewind.sources.databases import DatabaseDestination
from tradewind.sources.destinations import FileDestination
from tradewind.sources.http_client import HttpClient
from tradewind.sources.services import HttpService, OncePerKey, WeatherService
from tradewind.sources.topics import FileTopics, KafkaTopics, Topics
from tradewind.workspace import Workspace

_SECTIONS = {"workspace", "topics", "routes", "countries", "catalog", "service"}


class SettingsError(Exception):
    """Raised when settings are missing, invalid or unrecognised."""


@dataclass(frozen=True)
class Settings:
    """Builds a feed's components from the sections of a settings file."""

    sections: Mapping[str, Mapping]

    @classmethod
    def read(cls, path: str) -> "Settings":
        try:
            with open(path, "rb") as file:
                sections = tomllib.load(file)
        except (OSError, tomllib.TOMLDecodeError) as exc:
            raise SettingsError(f"Cannot read the settings in {path}: {exc}") from exc
        if unknown := sorted(sections.keys() - _SECTIONS):
            raise SettingsError(f"Unknown sections in {path}: {', '.join(unknown)}")
        return cls(sections)

    def deployment(self, spark: SparkSession) -> Deployment:
        """Build a deployment with a workspace, topics and one route for each topic that has a country assigned."""
        workspace = _build("workspace", Workspace, spark, **self._section("workspace"))
        countries = self.countries()
        topic_names = dict.fromkeys(country.topic for country in countries)
        if unknown := sorted(self._section("routes").keys() - topic_names):
            raise SettingsError(
                f"No country belongs to these routes: {', '.join(unknown)}"
            )
        routes = [self._route(workspace, topic) for topic in topic_names]
        return Deployment(workspace, self._topics(workspace), routes, countries)

    def countries(self) -> Countries:
        entries = self._section("countries")
        return [
            _build(f"countries.{code}", Country, code, **entry)
            for code, entry in entries.items()
        ] or COUNTRIES

    def catalog(self) -> CatalogFiles:
        return _build("catalog", CatalogFiles, **self._section("catalog"))

    def service(self) -> WeatherService:
        options = self._section("service")
        once_per_key = options.pop("once_per_key", False)
        limits = {
            name: options.pop(name)
            for name in ("max_in_flight", "requests_per_lot")
            if name in options
        }
        service = HttpService(_build("service", HttpClient, **options), **limits)
        return OncePerKey(service) if once_per_key else service

    def _topics(self, workspace: Workspace) -> Topics:
        options = self._section("topics")
        if "bootstrap_servers" in options:
            return _build("topics", KafkaTopics, workspace.spark, **options)
        return _build(
            "topics",
            FileTopics,
            workspace.spark,
            **{"path": workspace.path("topics"), **options},
        )

    def _route(self, workspace: Workspace, topic: str) -> Route:
        options = {
            "measure_type": MEASURE_TYPE.get(topic, "double"),
            **self._section("routes").get(topic, {}),
        }
        cadence_seconds = options.pop("cadence_seconds", None)
        if "url" in options:
            destination = _build(
                f"routes.{topic}", DatabaseDestination, workspace.spark, **options
            )
        else:
            table_name = options.pop("table", Route.table_name(workspace, topic))
            destination = _build(
                f"routes.{topic}",
                FileDestination,
                workspace.spark,
                table_name,
                **options,
            )
        return Route.of(workspace, topic, destination, cadence_seconds).with_commit_log(
            workspace
        )

    def _section(self, name: str) -> dict:
        return _expand_env_vars(self.sections.get(name, {}))


def _build(
    section: str, kind: Callable[..., Result], /, *args: object, **options: object
) -> Result:
    try:
        return kind(*args, **options)
    except (TypeError, ValueError) as exc:
        raise SettingsError(f"In section [{section}]: {exc}") from exc


def _expand_env_vars(value: object) -> object:
    if isinstance(value, Mapping):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(mention: re.Match) -> str:
    if mention[1] not in os.environ:
        raise SettingsError(
            f"The settings use the environment variable {mention[1]}, which is not set."
        )
    return os.environ[mention[1]]
