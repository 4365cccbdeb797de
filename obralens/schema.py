"""Names and types of the columns that the pipeline layers read from the three sources."""

CODE = "codigo_unico"
PROBLEM = "ult_problema"
CATEGORY = "categoria_problema"
DECLARED_AT = "ult_fec_decla_estim"

ACTIVE = "ACTIVE"
CLOSED = "CLOSED"
UNKNOWN = "DESCONOCIDO"

# Source datasets: active projects, the monitoring form and closed projects.
DATASETS = ("detalle", "f12b", "cierre")

# Columns selected from both project lists.
_SHARED_COLUMNS = (
    CODE,
    "estado",
    "situacion",
    "monto_viable",
    "costo_actualizado",
    "departamento",
    "provincia",
    "distrito",
    "ubigeo",
    "sector",
    "entidad",
    "tipo_inversion",
    "marco",
    "nivel",
    "funcion",
    "fecha_registro",
    "fecha_viabilidad",
)
# Columns selected from the active project list.
ACTIVE_COLUMNS = (
    *_SHARED_COLUMNS,
    "fec_ini_ejecucion",
    "fec_fin_ejecucion",
    "fec_ini_ejec_fisica",
    "fec_fin_ejec_fisica",
    "latitud",
    "longitud",
    "num_habitantes_benef",
    "expediente_tecnico",
    "tiene_f8",
    "tiene_f12b",
    "tiene_avan_fisico",
    "avance_fisico",
)
# Columns selected from the closed project list.
CLOSED_COLUMNS = (
    *_SHARED_COLUMNS,
    "latitud",
    "longitud",
    "fec_cierre",
    "culminada",
    "informe_cierre",
    "inicio_ejec_fisica",
    "culmina_ejec_fisica",
)
# Columns selected from the monitoring form; feed reports have the same columns.
FORM_COLUMNS = (
    CODE,
    PROBLEM,
    "ult_estado_situacional",
    "avance_fisico",
    "avance_ejecucion",
    DECLARED_AT,
    "primer_devengado",
    "ultimo_devengado",
    "devengado_acumulado",
)
SELECTED_COLUMNS = {
    "detalle": ACTIVE_COLUMNS,
    "f12b": FORM_COLUMNS,
    "cierre": CLOSED_COLUMNS,
}

# The form's monthly spending columns for the current year, in calendar order.
MONTHLY_SPEND_COLUMNS = tuple(
    f"dev_{month}_anio_vig"
    for month in "ene feb mar abr may jun jul ago set oct nov dic".split()
)
PROGRESS_COLUMNS = ("avance_fisico", "avance_ejecucion")

# String columns that are parsed as numbers, timestamps or months.
NUMERIC_COLUMNS = (
    "monto_viable",
    "costo_actualizado",
    *PROGRESS_COLUMNS,
    "devengado_acumulado",
    "num_habitantes_benef",
    "latitud",
    "longitud",
    *MONTHLY_SPEND_COLUMNS,
)
TIMESTAMP_COLUMNS = (
    "fecha_registro",
    "fecha_viabilidad",
    DECLARED_AT,
    "fec_ini_ejecucion",
    "fec_fin_ejecucion",
    "fec_ini_ejec_fisica",
    "fec_fin_ejec_fisica",
    "fec_cierre",
    "inicio_ejec_fisica",
    "culmina_ejec_fisica",
)
MONTH_COLUMNS = ("primer_devengado", "ultimo_devengado")

# Categorical columns whose missing values are imputed with UNKNOWN.
IMPUTED_CATEGORICAL_COLUMNS = (
    "departamento",
    "provincia",
    "distrito",
    "sector",
    "entidad",
    "situacion",
    "estado",
    "tipo_inversion",
    "marco",
    "nivel",
    "funcion",
)
