"""Dataset path rules: building and parsing stored file names."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# <ROOT>_exp<YYYY-MM-DD>_<YYYY-MM-DD>_<HH-MM-SS>[suffix].csv
SNAPSHOT_NAME = r"^([A-Za-z0-9^_]+?)_exp(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2}-\d{2})(.*)\.csv$"
# <ROOT>_samples_<YYYY-MM-DD>[suffix].<csv|parquet>
COMPACTED_NAME = r"^([A-Za-z0-9^_]+?)_samples_(\d{4}-\d{2}-\d{2})(.*)\.(csv|parquet)$"
# options/<provider>/<YYYY>/<MM>/<DD>/<file>
DATED_FOLDER = r"(?:^|/)(\d{4})/(\d{2})/(\d{2})/[^/]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path) -> Column:
    return F.regexp_extract(_col(path), r"([^/]+)$", 1)


def parent_folder(path, levels_up: int = 1) -> Column:
    """Name of the folder ``levels_up`` above the file."""
    pattern = r"([^/]+)" + r"/[^/]+" * levels_up + r"$"
    return F.regexp_extract(_col(path), pattern, 1)


def decode_path(path) -> Column:
    """File path as stored, from the URL-encoded form Spark reports in ``_metadata``."""
    return F.regexp_replace(F.url_decode(F.regexp_replace(_col(path), r"\+", "%2B")), r"^file:(//)?", "")


def dated_folder_date(path) -> Column:
    """The date of the ``YYYY/MM/DD`` folders holding a file, null when absent or invalid."""
    p = _col(path)
    ymd = F.concat_ws("-", F.regexp_extract(p, DATED_FOLDER, 1), F.regexp_extract(p, DATED_FOLDER, 2),
                      F.regexp_extract(p, DATED_FOLDER, 3))
    return F.when(p.rlike(DATED_FOLDER), F.try_to_date(ymd, "yyyy-MM-dd"))


def expiration_from_path(path) -> Column:
    """The date after ``_exp`` in a snapshot file name, when it is a real date."""
    text = F.regexp_extract(file_name(path), r"_exp(\d{4}-\d{2}-\d{2})_", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def compacted_day_from_path(path) -> Column:
    """The day of a compacted file (``<ROOT>_samples_<YYYY-MM-DD>...``)."""
    text = F.regexp_extract(file_name(path), r"_samples_(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def snapshot_file_name(root, expiration_date, sampled_at) -> Column:
    """``<ROOT>_exp<date>_<YYYY-MM-DD>_<HH-MM-SS>.csv`` for a UTC sample time."""
    return F.concat(_col(root), F.lit("_exp"), F.date_format(_col(expiration_date), "yyyy-MM-dd"), F.lit("_"),
                    F.date_format(_col(sampled_at), "yyyy-MM-dd_HH-mm-ss"), F.lit(".csv"))


def snapshot_path(provider, root, expiration_date, sampled_at) -> Column:
    """``options/<provider>/YYYY/MM/DD/<snapshot file>`` with UTC folders."""
    return F.concat_ws("/", F.lit("options"), _col(provider), F.date_format(_col(sampled_at), "yyyy/MM/dd"),
                       snapshot_file_name(root, expiration_date, sampled_at))


def compacted_path(provider, root, sample_date, storage_format: str) -> Column:
    return F.concat_ws("/", F.lit("options"), _col(provider), F.date_format(_col(sample_date), "yyyy/MM/dd"),
                       F.concat(_col(root), F.lit("_samples_"), F.date_format(_col(sample_date), "yyyy-MM-dd"),
                                F.lit("." + storage_format)))


def candle_path(provider, token, frequency) -> Column:
    return F.concat(F.lit("history/"), _col(provider), F.lit("/"), _col(token), F.lit("_"), _col(frequency),
                    F.lit(".csv"))
