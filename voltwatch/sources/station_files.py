"""Weather-station files held as a line table: preamble, per-file header and hourly rows.

A station file has eight ``KEY:;value`` metadata lines, a ``;`` header on line
9 whose column order differs between files, then one line per hour. The line
table (file_name, line_no, line) lets every file be parsed at once: the first
nine lines of each file are reduced to one row per file (metadata map and
resolved column positions), and the hourly lines are joined to that row by
file name and split with array functions. No Python runs per line.
"""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwatch.config import (
    DATE_HEADER,
    DEFAULT_PARAMS,
    GUST_KEYWORD,
    HOUR_HEADER,
    RAIN_KEYWORD,
    STATION_CODE_KEY,
    STATION_NAME_KEY,
    STATION_STATE_KEY,
    StudyParams,
)
from voltwatch.functions import parse_slash_date, parse_weather_number, trim_ws
from voltwatch.session import new_work_dir
from voltwatch.worktables import WorkTable

log = logging.getLogger(__name__)

HOURLY_COLUMNS = ["file_name", "state", "station", "station_code", "year", "month", "rain_mm", "gust_ms"]


def scan_station_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, str]]:
    """The line table (file_name, line_no, line) of a folder's station files, and why others have no lines.

    Every file directly in ``folder`` whose name ends in ``.csv`` in any case counts, whatever else the
    name holds. Files are read whole (one station-period each, a year of hours at most), decoded as
    Latin-1 and split into numbered lines by built-in functions. A final empty piece after the
    last newline is not a line. Spark passes over names that begin with ``_`` or ``.``; such files
    are read from copies. Files that could not be read (``unreadable``) or are empty (``too_short``) are
    named beside the table. A folder without station files is an error.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf, root = spark._jsc.hadoopConfiguration(), hadoop.Path(folder)
    fs = root.getFileSystem(conf)
    listed = [f for f in fs.listStatus(root) if f.isFile() and f.getPath().getName().lower().endswith(".csv")] if fs.exists(root) else []
    if not listed:
        raise FileNotFoundError(f"no station file in {folder}")
    offered = {f.getPath().getName(): f.getPath() for f in listed if f.getLen()}
    without_lines = {f.getPath().getName(): "too_short" for f in listed if not f.getLen()}

    name = F.substring_index("path", "/", -1)
    reader = spark.read.format("binaryFile").option("ignoreCorruptFiles", "true")
    seen = reader.load(folder).select(name.alias("file_name"), "content").where(F.lower("file_name").endswith(".csv"))
    passed_over = sorted(offered.keys() - {r.file_name for r in seen.select("file_name").collect()})  # names only, as listed above
    if passed_over:
        copies = new_work_dir(spark, "station-files")
        hadoop.Path(copies).getFileSystem(conf).mkdirs(hadoop.Path(copies))
        for i, file_name in enumerate(passed_over):
            try:
                hadoop.FileUtil.copy(fs, offered[file_name], hadoop.Path(copies).getFileSystem(conf), hadoop.Path(f"{copies}/{i}"), False, conf)
            except Py4JJavaError as error:  # reported below with the others that have no lines
                log.warning("station file %s cannot be copied: %s", file_name, error.java_exception)
        names = spark.createDataFrame([(str(i), file_name) for i, file_name in enumerate(passed_over)], "_copy string, file_name string")
        copied = reader.load(copies).select(name.alias("_copy"), "content").join(F.broadcast(names), "_copy").select("file_name", "content")
        seen = seen.union(copied)

    lines = WorkTable.write(numbered_lines(seen), "station lines").df
    read = {r.file_name for r in lines.where("line_no = 1").select("file_name").collect()}
    return lines, without_lines | {name: "unreadable" for name in sorted(offered.keys() - read)}


def numbered_lines(files: DataFrame) -> DataFrame:
    """The numbered lines of whole files (file_name, content); each file is split once, not once per line."""
    text = F.decode("content", "ISO-8859-1")
    pieces = F.split(F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(text), "\n")
    numbered = files.select("file_name", F.posexplode(pieces).alias("pos", "line"))
    return numbered.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def read_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """The line table of a folder of raw station files; see ``scan_station_folder``."""
    return scan_station_folder(spark, folder)[0]


def station_file_lines(lines: DataFrame) -> DataFrame:
    """All lines, without a trailing carriage return."""
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.expr("substr(line, 1, length(line) - 1)")).otherwise(line)
    return lines.select("file_name", "line_no", text.alias("text"))


def file_inventory(lines: DataFrame) -> DataFrame:
    """One row per station file: number of lines and the largest line number."""
    return station_file_lines(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.max("line_no").cast("bigint").alias("last_line_no"),
    )


def preamble_entries(lines: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Metadata of each file's preamble, one row per file and key; a later line wins."""
    head = station_file_lines(lines).filter(F.col("line_no") <= params.preamble_lines)
    head = head.select("file_name", "line_no", trim_ws("text").alias("t")).filter(F.col("t").contains(":;"))
    parts = head.select(
        "file_name",
        "line_no",
        F.upper(trim_ws(F.split_part(F.col("t"), F.lit(":;"), F.lit(1)))).alias("meta_key"),
        trim_ws(F.expr("substr(t, instr(t, ':;') + 2)")).alias("meta_value"),
    )
    latest = parts.groupBy("file_name", "meta_key").agg(
        F.max_by(F.struct("meta_value", "line_no"), F.col("line_no")).alias("e")
    )
    return latest.select("file_name", "meta_key", F.col("e.meta_value").alias("meta_value"), F.col("e.line_no").alias("line_no"))


def _entries(header_text: Column) -> Column:
    """Non-empty trimmed header entries with their raw field index."""
    raw = F.split(header_text, ";")
    tagged = F.transform(raw, lambda x, i: F.struct(trim_ws(x).alias("n"), i.alias("i")))
    return F.filter(tagged, lambda e: e["n"] != "")


def _resolve(entries: Column, pred) -> tuple[Column, Column]:
    """(compact 0-based position, raw field index) of the first entry satisfying ``pred``."""
    hits = F.transform(entries, lambda e: F.coalesce(pred(e["n"]), F.lit(False)))
    pos = F.array_position(hits, True)
    compact = F.when(pos > 0, (pos - 1).cast("int"))
    raw_idx = F.when(pos > 0, F.get(entries, (pos - 1).cast("int"))["i"])
    return compact, raw_idx


def file_layouts(lines: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per file with a header line: positions of Data, hour, rain and gust.

    ``*_pos`` number the non-empty header entries from 0; ``*_idx`` are the
    raw field indexes used to cut the hourly lines.
    """
    header_line = params.preamble_lines + 1
    hdr = station_file_lines(lines).filter(F.col("line_no") == header_line).select("file_name", "text")
    hdr = hdr.withColumn("entries", _entries(F.col("text")))
    date_pos, date_idx = _resolve(F.col("entries"), lambda n: n == DATE_HEADER)
    hour_pos, hour_idx = _resolve(F.col("entries"), lambda n: n == HOUR_HEADER)
    rain_pos, rain_idx = _resolve(F.col("entries"), lambda n: F.upper(n).contains(RAIN_KEYWORD))
    gust_pos, gust_idx = _resolve(F.col("entries"), lambda n: F.upper(n).contains(GUST_KEYWORD))
    return hdr.select(
        "file_name",
        F.size("entries").cast("int").alias("columns"),
        date_pos.alias("date_pos"),
        rain_pos.alias("rain_pos"),
        gust_pos.alias("gust_pos"),
        hour_pos.alias("hour_pos"),
        date_idx.alias("date_idx"),
        hour_idx.alias("hour_idx"),
        rain_idx.alias("rain_idx"),
        gust_idx.alias("gust_idx"),
    )


def file_tags(lines: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """State, station name and station code of each file, from its preamble."""
    meta = preamble_entries(lines, params)

    def pick(key: str) -> Column:
        return F.max_by(F.col("meta_value"), F.when(F.col("meta_key") == key, F.col("line_no")))

    return meta.groupBy("file_name").agg(
        pick(STATION_STATE_KEY).alias("state"),
        pick(STATION_NAME_KEY).alias("station"),
        pick(STATION_CODE_KEY).alias("station_code"),
        F.max(F.col("meta_key") == STATION_STATE_KEY).alias("has_state"),
        F.max(F.col("meta_key") == STATION_NAME_KEY).alias("has_station"),
        F.max(F.col("meta_key") == STATION_CODE_KEY).alias("has_code"),
    )


def usable_files(lines: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Files with a header holding Data, rain and gust columns, with their tags."""
    layouts = file_layouts(lines, params).filter(
        F.col("date_idx").isNotNull() & F.col("rain_idx").isNotNull() & F.col("gust_idx").isNotNull()
    )
    tags = file_tags(lines, params)
    return layouts.join(tags, "file_name", "left")


def station_hours(
    lines: DataFrame,
    params: StudyParams = DEFAULT_PARAMS,
    files: DataFrame | None = None,
    sentinels: tuple[float, ...] = (),
) -> DataFrame:
    """Hourly rows of every usable station file, tagged with the file's station.

    Each data line is split on ';' and cut at its own file's column positions.
    Date, rain and gust texts are kept next to their parsed values so the
    parsing reports can reuse this table. Repeated hours stay. Readings equal
    to one of ``sentinels`` (for example -9999) become null; by default every
    number is kept as read.
    """
    files = usable_files(lines, params) if files is None else files
    body = station_file_lines(lines).filter(F.col("line_no") > params.preamble_lines + 1)
    body = body.filter(trim_ws("text") != "")
    # Out of an array, a line is split once: a filter on plain columns would split it again for each field.
    j = body.join(files, "file_name").select("*", F.inline(F.array(F.struct(F.split("text", ";").alias("_fields")))))
    fields = F.col("_fields")
    date_text = F.get(fields, F.col("date_idx"))
    rain_text = F.get(fields, F.col("rain_idx"))
    gust_text = F.get(fields, F.col("gust_idx"))
    hour_text = F.when(F.col("hour_idx").isNotNull(), trim_ws(F.get(fields, F.col("hour_idx"))))
    obs = parse_slash_date(date_text)
    return j.select(
        "file_name",
        "line_no",
        "state",
        "station",
        "station_code",
        obs.alias("obs_date"),
        hour_text.alias("hour"),
        F.year(obs).alias("year"),
        F.month(obs).alias("month"),
        _unless_sentinel(parse_weather_number(rain_text), sentinels).alias("rain_mm"),
        _unless_sentinel(parse_weather_number(gust_text), sentinels).alias("gust_ms"),
        date_text.alias("data_text"),
        rain_text.alias("rain_text"),
        gust_text.alias("gust_text"),
    )


def _unless_sentinel(value: Column, sentinels: tuple[float, ...]) -> Column:
    if not sentinels:
        return value
    return F.when(~value.isin(list(sentinels)), value)


def rejected_files(lines: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Files the weather load skips or only partly uses, with the first reason."""
    inv = file_inventory(lines)
    layouts = file_layouts(lines, params)
    tags = file_tags(lines, params)
    j = inv.join(layouts, "file_name", "left").join(tags, "file_name", "left")
    header_line = params.preamble_lines + 1
    missing_meta = ~(
        F.coalesce(F.col("has_state"), F.lit(False))
        & F.coalesce(F.col("has_station"), F.lit(False))
        & F.coalesce(F.col("has_code"), F.lit(False))
    )
    reason = (
        F.when(F.col("lines") < header_line, "too_short")
        .when(F.col("date_pos").isNull(), "no_date_column")
        .when(F.col("rain_pos").isNull(), "no_rain_column")
        .when(F.col("gust_pos").isNull(), "no_gust_column")
        .when(missing_meta, "missing_metadata")
    )
    return j.select("file_name", reason.alias("reason")).filter(F.col("reason").isNotNull())
