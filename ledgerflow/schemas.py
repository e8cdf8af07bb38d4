"""Schemas and column sets of the budget-execution ledger and the rate table.

The staging ledger has the 52 columns of the monthly files, in file order.
Curation keeps 31 of them (all ``codigo*`` codes and the two cut-off parts
are dropped) and appends six US dollar amounts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Institution label of the ministry whose spending the curated ledger follows.
MINISTRY_LABEL = "007-MINISTERIO DE INSTRUCCIÓN PÚBLICA Y CIENCIAS"
MINISTRY_CODE = 7

# Years consolidated into the curated ledger.
CURATED_YEARS = tuple(range(2019, 2025))
# Years for which monthly dollar rates are built.
RATE_YEARS = tuple(range(2019, 2026))

PERIOD_KEYS = ("anio", "mes")
CUTOFF = "fechaCorte"

# Staging columns in file order, with their Spark types.
_STAGING = [
    ("anio", "int"),
    ("mes", "int"),
    ("codigoNivel", "int"),
    ("descripcionNivel", "string"),
    ("codigoEntidad", "int"),
    ("descripcionEntidad", "string"),
    ("codigoUnidadResponsable", "int"),
    ("descripcionUnidadResponsable", "string"),
    ("codigoTipoPresupuesto_ClasePrograma", "int"),
    ("descripcionTipoPresupuesto_ClasePrograma", "string"),
    ("codigoPrograma", "int"),
    ("descripcionPrograma", "string"),
    ("codigoSubprograma", "int"),
    ("descripcionSubprograma", "string"),
    ("codigoProyecto_Actividad", "int"),
    ("descripcionProyecto_Actividad", "string"),
    ("codigoFinalidad", "int"),
    ("finalidad", "string"),
    ("codigoFuncion", "int"),
    ("funcion", "string"),
    ("codigoSubfuncion", "int"),
    ("subfuncion", "string"),
    ("grupoEconomico", "string"),
    ("subgrupoEconomico", "string"),
    ("categoriaEconomica", "string"),
    ("codigoFuenteFinanciamiento", "int"),
    ("descripcionFuenteFinanciamiento", "string"),
    ("codigoGrupoObjetoGasto", "int"),
    ("grupoObjetoGasto", "string"),
    ("codigoSubgrupoObjetoGasto", "int"),
    ("subgrupoObjetoGasto", "string"),
    ("codigoObjetoGasto", "int"),
    ("objetoGasto", "string"),
    ("codigoOrganismoFinanciador", "int"),
    ("descripcionOrganismoFinanciador", "string"),
    ("codigoDepartamento", "int"),
    ("departamento", "string"),
    ("codigoUAF", "int"),
    ("descripcionUAF", "string"),
    ("codigoNivelFinanciero", "int"),
    ("nombreNivelFinanciero", "string"),
    ("codigoClasificacion", "string"),
    ("descripcionClasificacion", "string"),
    ("presupuestoInicialAprobado", "bigint"),
    ("montoVigente", "bigint"),
    ("montoPlanFinancieroVigente", "bigint"),
    ("montoEjecutado", "bigint"),
    ("montoTransferido", "bigint"),
    ("montoPagado", "bigint"),
    ("mesCorte", "int"),
    ("anioCorte", "int"),
    ("fechaCorte", "date"),
]

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
}

STAGING_COLUMNS = tuple(name for name, _ in _STAGING)
STAGING_TYPES = dict(_STAGING)
STAGING_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind], True) for name, kind in _STAGING]
)
TEXT_COLUMNS = tuple(name for name, kind in _STAGING if kind == "string")
AMOUNT_COLUMNS = (
    "presupuestoInicialAprobado",
    "montoVigente",
    "montoPlanFinancieroVigente",
    "montoEjecutado",
    "montoTransferido",
    "montoPagado",
)

# Columns removed by curation: every code column and the two cut-off parts.
DROPPED_COLUMNS = tuple(
    name for name in STAGING_COLUMNS if name.startswith("codigo")
) + ("mesCorte", "anioCorte")
CURATED_COLUMNS = tuple(c for c in STAGING_COLUMNS if c not in DROPPED_COLUMNS)

# Labels that identify a curated line within its month. The institution's own
# label is left out: only its spelling varies.
LINE_LABEL_COLUMNS = tuple(c for c in CURATED_COLUMNS if STAGING_TYPES[c] == "string" and c != "descripcionEntidad")

# The 30-column duplicate audit key: the curated columns without
# subgrupoObjetoGasto, so rows differing only there count as copies.
AUDIT_KEY_COLUMNS = tuple(c for c in CURATED_COLUMNS if c != "subgrupoObjetoGasto")

# Guaraní amount -> US dollar column. The names are irregular, so they are
# listed rather than derived.
USD_COLUMNS = {
    "presupuestoInicialAprobado": "presupuesto_usd",
    "montoVigente": "montoVigente_usd",
    "montoPlanFinancieroVigente": "montoPlanFinanciero_usd",
    "montoEjecutado": "montoEjecutado_usd",
    "montoTransferido": "montoTransferido_usd",
    "montoPagado": "montoPagado_usd",
}
USD_LEDGER_COLUMNS = CURATED_COLUMNS + tuple(USD_COLUMNS.values())

# Declared text lengths of the source schema (VARCHAR sizes).
_LENGTH_50 = ("codigoClasificacion",)
_LENGTH_100 = (
    "descripcionNivel",
    "finalidad",
    "funcion",
    "subfuncion",
    "grupoEconomico",
    "subgrupoEconomico",
    "categoriaEconomica",
    "grupoObjetoGasto",
    "subgrupoObjetoGasto",
    "objetoGasto",
    "departamento",
    "nombreNivelFinanciero",
)
_LENGTH_150 = (
    "descripcionEntidad",
    "descripcionPrograma",
    "descripcionSubprograma",
    "descripcionOrganismoFinanciador",
    "descripcionUAF",
    "descripcionClasificacion",
)


def _declared_length(column: str) -> int:
    if column in _LENGTH_50:
        return 50
    if column in _LENGTH_100:
        return 100
    if column in _LENGTH_150:
        return 150
    return 200


DECLARED_LENGTHS = {c: _declared_length(c) for c in TEXT_COLUMNS}

RATE_SCHEMA = T.StructType(
    [
        T.StructField("anio", T.IntegerType(), True),
        T.StructField("mes", T.IntegerType(), True),
        T.StructField("compra", T.DoubleType(), True),
    ]
)

# Columns that identify a budget line across reports of a period.
LINE_CODE_COLUMNS = (
    "codigoEntidad",
    "codigoUnidadResponsable",
    "codigoPrograma",
    "codigoSubprograma",
    "codigoProyecto_Actividad",
    "codigoObjetoGasto",
    "codigoFuenteFinanciamiento",
    "codigoDepartamento",
)
