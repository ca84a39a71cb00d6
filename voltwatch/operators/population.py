"""Population from census workbooks whose sheet and header row must be found.

The workbooks arrive as a cell table: one row per sheet row, cells as text.
Header detection is a relational search over that table: fold each row's
cells, keep rows mentioning codes, municipalities and population, count the
non-null codes below each candidate with an equi-join on the sheet, and pick
the first accepted candidate per workbook with an ordering aggregate rather
than a loop over sheets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from voltwatch.config import DEFAULT_PARAMS, HEADER_KEYWORDS, StudyParams
from voltwatch.functions import first_digit_run, fold_text, municipality_code, parse_population_number, trim_ws


def _folded_cells() -> Column:
    return F.transform(F.col("cells"), lambda c: fold_text(c))


def _first_position(folded: Column, *keywords: str) -> Column:
    """0-based position of the first folded cell containing every keyword; null if none."""
    hit = F.transform(folded, lambda c: F.coalesce(_all_in(c, keywords), F.lit(False)))
    pos = F.array_position(hit, True)
    return F.when(pos > 0, (pos - 1).cast("int"))


def _all_in(c: Column, keywords: tuple[str, ...]) -> Column:
    cond = None
    for kw in keywords:
        part = c.contains(kw)
        cond = part if cond is None else cond & part
    return cond


def header_candidates(sheet_rows: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Every sheet row that looks like the population header, with codes counted below it.

    ``code_column`` is the first folded cell containing COD and MUNIC;
    ``codes_below`` counts later rows of the same sheet with a non-null cell
    there; ``accepted`` needs at least ``params.min_codes`` of them.
    """
    # Folding works character by character, so the folded row text contains a
    # keyword exactly when the row text folded as a whole does; only the few
    # matching rows have their cells folded one by one.
    text = fold_text(F.array_join(F.col("cells"), " "))
    cond = None
    for kw in HEADER_KEYWORDS:
        part = text.contains(kw)
        cond = part if cond is None else cond & part
    folded = sheet_rows.filter(cond).select(
        "workbook", "sheet_idx", "sheet_name", "row_idx", _folded_cells().alias("folded")
    )
    cands = folded.select(
        "workbook", "sheet_idx", "sheet_name", F.col("row_idx").alias("header_row_idx"),
        _first_position(F.col("folded"), "COD", "MUNIC").alias("code_column"),
        F.col("folded").alias("header"),
    )
    c = cands.alias("c")
    b = sheet_rows.select("workbook", "sheet_idx", "row_idx", "cells").alias("b")
    j = c.join(
        b,
        (F.col("c.workbook") == F.col("b.workbook"))
        & (F.col("c.sheet_idx") == F.col("b.sheet_idx"))
        & (F.col("b.row_idx") > F.col("c.header_row_idx"))
        & F.col("c.code_column").isNotNull(),
        "left",
    )
    out = j.groupBy(
        F.col("c.workbook").alias("workbook"),
        F.col("c.sheet_idx").alias("sheet_idx"),
        F.col("c.sheet_name").alias("sheet_name"),
        F.col("c.header_row_idx").alias("header_row_idx"),
        F.col("c.code_column").alias("code_column"),
    ).agg(
        F.count_if(F.get(F.col("b.cells"), F.col("c.code_column")).isNotNull()).alias("codes_below"),
        F.first(F.col("c.header")).alias("header"),
    )
    return out.select(
        "workbook", "sheet_idx", "sheet_name",
        F.col("header_row_idx").alias("row_idx"),
        "code_column",
        F.col("codes_below").cast("bigint"),
        (F.col("codes_below") >= params.min_codes).alias("accepted"),
        "header",
    )


def workbook_choice(sheet_rows: DataFrame) -> DataFrame:
    """Candidate workbooks ('.xls' or '.xlsx', any case), flagging the one to read.

    The first '.xls' by name in code-point order wins; without one, the first
    '.xlsx'. ``candidates`` above one is worth a warning.
    """
    names = sheet_rows.select("workbook").distinct()
    lower = F.lower(F.col("workbook"))
    names = names.filter(lower.endswith(".xls") | lower.endswith(".xlsx"))
    names = names.withColumn("_rank", F.struct(lower.endswith(".xlsx").alias("x"), F.col("workbook").alias("w")))
    # One row per offered workbook file name: a handful, so one ordered window suffices.
    everything = Window.partitionBy()
    return names.select(
        "workbook",
        (F.col("_rank") == F.min("_rank").over(everything)).alias("chosen"),
        F.count(F.lit(1)).over(everything).cast("bigint").alias("candidates"),
    )


def _sheet_order() -> Column:
    pref = F.when(fold_text("sheet_name").contains("MUNIC"), F.lit(0)).otherwise(F.lit(1))
    return F.struct(pref.alias("p"), F.col("sheet_idx").alias("s"), F.col("row_idx").alias("r"))


def sheet_choice(candidates: DataFrame) -> DataFrame:
    """Per workbook, the first accepted header in sheet order (municipality sheets first).

    ``rejected_before`` counts the candidates tried before it.
    """
    c = candidates.withColumn("_o", _sheet_order())
    first = c.filter("accepted").groupBy("workbook").agg(F.min("_o").alias("_first"))
    j = c.join(first, "workbook")
    out = j.groupBy("workbook", "_first").agg(
        F.count_if(F.col("_o") < F.col("_first")).alias("rejected_before"),
        F.max_by(F.struct("sheet_idx", "sheet_name", "row_idx", "codes_below", "code_column", "header"), F.col("_o") == F.col("_first")).alias("c"),
    )
    return out.select(
        "workbook",
        F.col("c.sheet_idx").alias("sheet_idx"),
        F.col("c.sheet_name").alias("sheet_name"),
        F.col("c.row_idx").alias("header_row_idx"),
        F.col("c.codes_below").alias("codes_below"),
        F.col("rejected_before").cast("bigint"),
        F.col("c.code_column").alias("code_column"),
        F.col("c.header").alias("header"),
    )


@dataclass
class PopulationSource:
    """The chosen workbook, sheet and header, with the positions of the used columns."""

    workbook: str
    sheet_idx: int
    sheet_name: str
    header_row_idx: int
    rejected_before: int
    state_code_pos: int | None
    muni_code_pos: int | None
    name_pos: int | None
    population_pos: int | None
    workbooks_offered: int


def _position_in(header: list[str | None], *keywords: str) -> int | None:
    for i, cell in enumerate(header):
        if cell is not None and all(k in cell for k in keywords):
            return i
    return None


def resolve_source(sheet_rows: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> tuple[PopulationSource, DataFrame]:
    """Choose the workbook and its header; raise when none qualifies.

    Returns the choice (one small row brought to the driver) and the
    candidate table for reporting.
    """
    books = workbook_choice(sheet_rows).filter("chosen").collect()
    if not books:
        raise FileNotFoundError("no '.xls' or '.xlsx' population workbook is offered")
    book = books[0]
    cands = header_candidates(sheet_rows.filter(F.col("workbook") == book["workbook"]), params)
    chosen: list[Row] = sheet_choice(cands).collect()
    if not chosen:
        raise ValueError(f"no municipality sheet with {params.min_codes} codes under its header in {book['workbook']}")
    c = chosen[0]
    header = list(c["header"])
    src = PopulationSource(
        workbook=book["workbook"],
        sheet_idx=c["sheet_idx"],
        sheet_name=c["sheet_name"],
        header_row_idx=c["header_row_idx"],
        rejected_before=c["rejected_before"],
        state_code_pos=_position_in(header, "COD", "UF"),
        muni_code_pos=_position_in(header, "COD", "MUNIC"),
        name_pos=_position_in(header, "NOME"),
        population_pos=_position_in(header, "POPULACAO"),
        workbooks_offered=book["candidates"],
    )
    for field in ("state_code_pos", "muni_code_pos", "name_pos", "population_pos"):
        if getattr(src, field) is None:
            raise ValueError(f"population header lacks a column for {field}: {header}")
    return src, cands


def _cell(pos: int | None) -> Column:
    return F.get(F.col("cells"), F.lit(pos)) if pos is not None else F.lit(None).cast("string")


def data_rows(sheet_rows: DataFrame, src: PopulationSource) -> DataFrame:
    """Rows below the chosen header with the raw cells of the used columns."""
    rows = sheet_rows.filter(
        (F.col("workbook") == src.workbook)
        & (F.col("sheet_idx") == src.sheet_idx)
        & (F.col("row_idx") > src.header_row_idx)
    )
    return rows.select(
        "row_idx",
        trim_ws(_cell(0)).alias("uf"),
        _cell(src.state_code_pos).alias("state_part"),
        _cell(src.muni_code_pos).alias("muni_part"),
        _cell(src.name_pos).alias("name_cell"),
        _cell(src.population_pos).alias("population_cell"),
    )


def population_rows(data: DataFrame) -> DataFrame:
    """Municipality code, census name and population per row; rows failing either are dropped."""
    kept = data.filter(F.col("state_part").isNotNull() & F.col("muni_part").isNotNull())
    typed = kept.select(
        municipality_code("state_part", "muni_part").alias("municipality_code"),
        trim_ws("name_cell").alias("census_name"),
        parse_population_number("population_cell").alias("population"),
        "uf",
    )
    return typed.filter(F.col("population").isNotNull())


def load_population(sheet_rows: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Code, census name and population per municipality of the chosen sheet."""
    src, _ = resolve_source(sheet_rows, params)
    return population_rows(data_rows(sheet_rows, src)).select("municipality_code", "census_name", "population")


def rejected_headers(candidates: DataFrame) -> DataFrame:
    """Header candidates tried before the accepted one, with the codes below each (``codes_below``)."""
    ordered = candidates.withColumn("_o", _sheet_order())
    first = ordered.where("accepted").groupBy("workbook").agg(F.min("_o").alias("_first"))
    return ordered.join(first, "workbook", "left").where("_first is null or _o < _first").select("workbook", "sheet_name", "row_idx", F.coalesce("codes_below", F.lit(0)).alias("codes_below"))


def load_audit(sheet_rows: DataFrame, params: StudyParams = DEFAULT_PARAMS, src: PopulationSource | None = None) -> DataFrame:
    """One row on how the load went: choice, rejected candidates and row fates.

    ``src`` is the choice of ``resolve_source``, if it is known already.
    """
    src = src or resolve_source(sheet_rows, params)[0]
    d = data_rows(sheet_rows, src)
    no_code = F.col("state_part").isNull() | F.col("muni_part").isNull()
    pop = parse_population_number("population_cell")
    counts = d.agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(no_code).alias("dropped_no_code"),
        F.count_if(~no_code & pop.isNull()).alias("dropped_population"),
        F.count_if(~no_code & pop.isNotNull()).alias("loaded"),
    )
    return counts.select(
        F.lit(src.workbook).alias("workbook"),
        F.lit(src.sheet_name).alias("sheet_name"),
        F.lit(src.header_row_idx).cast("bigint").alias("header_row_idx"),
        F.lit(src.rejected_before).cast("bigint").alias("rejected_candidates"),
        *[F.col(c).cast("bigint").alias(c) for c in ("data_rows", "dropped_no_code", "dropped_population", "loaded")],
    )


def zero_pad_digits(col: Column, width: int) -> Column:
    run = first_digit_run(col)
    return F.lpad(run, F.greatest(F.length(run), F.lit(width)), "0")


def state_totals_check(sheet_rows: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Per state: the summary sheet's reported population against the summed municipal rows."""
    src, cands = resolve_source(sheet_rows, params)
    book = sheet_rows.filter(F.col("workbook") == src.workbook)
    summary_heads = cands.filter(F.col("code_column").isNull()).select(
        "workbook", "sheet_idx", F.col("row_idx").alias("h")
    )
    below = book.join(summary_heads, ["workbook", "sheet_idx"]).filter(F.col("row_idx") > F.col("h"))
    first = trim_ws(F.get(F.col("cells"), 0))
    nonnull = F.filter(F.col("cells"), lambda c: c.isNotNull())
    last_cell = F.get(nonnull, F.size(nonnull) - 1)
    reported = below.filter(first.rlike("^[A-Za-z]{2}$")).select(
        first.alias("state"), parse_population_number(last_cell).alias("reported")
    )
    reported = reported.groupBy("state").agg(F.max("reported").alias("reported"))
    loaded = population_rows(data_rows(sheet_rows, src)).groupBy(F.col("uf").alias("state")).agg(
        F.sum("population").alias("loaded_sum"), F.count(F.lit(1)).alias("municipalities")
    )
    j = reported.join(loaded, "state", "full_outer")
    return j.select(
        "state",
        F.col("reported").cast("double"),
        F.col("loaded_sum").cast("double"),
        F.coalesce("municipalities", F.lit(0)).cast("bigint").alias("municipalities"),
        (F.col("reported") - F.col("loaded_sum")).alias("difference"),
    )
