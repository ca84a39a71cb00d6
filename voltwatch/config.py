"""Study parameters and the fixed values the inputs are matched against."""

from __future__ import annotations

from dataclasses import dataclass, field

# Indicator codes studied: frequency and duration (all causes), their
# external-unplanned-cause parts, and the consumer count used as a weight.
STUDIED_INDICATORS = ("DEC", "FEC", "DECXN", "FECXN", "NumCon")

# Indicators whose consumer-weighted means are reported.
WEIGHTED_INDICATORS = ("DEC", "FEC", "DECXN", "FECXN")

# Text tokens that mean "missing" in the regulator's delimited files
# (the default missing-value list of common CSV readers), whole field,
# case-sensitive.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Header names of the regulator's indicator file, in file order, with the
# column each one becomes.
INDICATOR_FILE_COLUMNS = (
    ("DatGeracaoConjuntoDados", "generated_on"),
    ("IdeConjUndConsumidoras", "set_id"),
    ("DscConjUndConsumidoras", "set_name"),
    ("SigAgente", "distributor"),
    ("NumCNPJ", "cnpj"),
    ("SigIndicador", "indicator"),
    ("AnoIndice", "year_text"),
    ("NumPeriodoIndice", "month_text"),
    ("VlrIndiceEnviado", "value_text"),
)

# Header names of the crosswalk file (note "Unid" where the indicator file
# has "Und"), with the column each one becomes.
CROSSWALK_FILE_COLUMNS = (
    ("IdeConjUnidConsumidoras", "set_id"),
    ("CodMunicipio", "municipality_code"),
    ("NomMunicipio", "municipality_name"),
    ("SigUF", "state"),
)

# Header names of the exported enriched file, in order, with the column
# each one comes from.
EXPORT_COLUMNS = (
    ("IdeConjUndConsumidoras", "set_id"),
    ("DscConjUndConsumidoras", "set_name"),
    ("SigAgente", "distributor"),
    ("CodMunicipio", "municipality_code"),
    ("NomeMunicipioIBGE", "census_name"),
    ("SigUF", "state"),
    ("Ano", "year"),
    ("Mes", "month"),
    ("SigIndicador", "indicator"),
    ("ValorIndicador", "value"),
    ("PopulacaoEstimada", "population"),
    ("PrecipitacaoMediaMM", "mean_rain_mm"),
    ("RajadaMaximaMS", "max_gust_ms"),
    ("HorasComChuvaForte", "heavy_rain_hours"),
    ("NumEstacoes", "station_count"),
)

# Station-file metadata keys that tag each hourly row.
STATION_STATE_KEY = "UF"
STATION_NAME_KEY = "ESTACAO"
STATION_CODE_KEY = "CODIGO (WMO)"

# Keywords that resolve the station columns (upper-cased header entries).
RAIN_KEYWORD = "PRECIPITA"
GUST_KEYWORD = "RAJADA"
DATE_HEADER = "Data"
HOUR_HEADER = "Hora UTC"

# Keywords that identify the municipality population header row.
HEADER_KEYWORDS = ("COD", "MUNIC", "POPULA")

# Reading value that stations write for "no measurement".
STATION_SENTINEL = -9999.0


@dataclass(frozen=True)
class StudyParams:
    """Parameters of one study run.

    year: target year kept by the indicator and weather loads.
    indicators: indicator codes kept (case-sensitive, after trimming).
    rain_threshold_mm: hourly rain at or above which an hour is heavy.
    min_codes: non-null municipality codes a header needs below it.
    preamble_lines: metadata lines at the top of a station file.
    """

    year: int = 2025
    indicators: tuple[str, ...] = field(default=STUDIED_INDICATORS)
    rain_threshold_mm: float = 10.0
    min_codes: int = 500
    preamble_lines: int = 8


DEFAULT_PARAMS = StudyParams()
