import pytest
from pyspark.sql.functions import raise_error

from spinlog.model import ARTISTS
from spinlog.sources.csv_tables import read_csv, write_csv
from spinlog.sources.files import REPLACED_MARKER
from tests.support import to_multiset, create_df

INITIAL_ROWS = [(1, "Ann"), (2, "Bo")]


@pytest.fixture
def export(spark, tmp_path) -> str:
    write_csv(create_df(spark, ARTISTS, INITIAL_ROWS), str(tmp_path), ARTISTS)
    return str(tmp_path)


def test_failed_export_preserves_previous_export(spark, export, tmp_path):
    failing_df = create_df(spark, ARTISTS, INITIAL_ROWS).withColumn(
        "name", raise_error("no space left").cast("string")
    )
    with pytest.raises(Exception, match="no space left"):
        write_csv(failing_df, export, ARTISTS)
    assert to_multiset(read_csv(spark, export, ARTISTS)) == to_multiset(INITIAL_ROWS)
    assert [entry.name for entry in tmp_path.iterdir()] == ["artists.csv"]


def test_export_can_overwrite_its_own_source_and_archives_previous_files(
    spark, export, tmp_path
):
    previous_files = {entry.name for entry in (tmp_path / "artists.csv").iterdir()}
    write_csv(read_csv(spark, export, ARTISTS).filter("id = 2"), export, ARTISTS)
    assert to_multiset(read_csv(spark, export, ARTISTS)) == to_multiset(
        INITIAL_ROWS[1:]
    )
    assert {
        entry.name for entry in tmp_path.glob(f"{REPLACED_MARKER}/*/*")
    } == previous_files
