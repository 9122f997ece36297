import pytest

from panelworks.operators.skew import MAX_GROUP_ROWS_SETTING
from panelworks.session import build_session
from panelworks.storage.lake import Lake
from tests.awkward_tables import TABLES
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.ui.showConsoleProgress": "false",
        # Fail any test in which a join loses its keys and becomes an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Force large-scale query plans: disable auto-broadcast and partition coalescing, and lower the skew threshold."""
    configure(
        {
            MAX_GROUP_ROWS_SETTING: 8,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **TABLES)


@pytest.fixture
def inputs(tmp_path_factory):
    """Return a function that writes the given tables to a new input folder."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
