"""Tokenization and keyword rules for free-text project problem descriptions."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract_all, when

OTHER = "OTRO"

# Keywords for each problem category, in order of precedence.
PROBLEM_KEYWORDS = {
    "SOCIAL": ("social", "comunidad", "poblacion", "huelga", "protesta"),
    "PRESUPUESTO": (
        "presupuesto",
        "financiero",
        "recursos",
        "transferencia",
        "dinero",
        "pago",
        "pension",
    ),
    "TECNICO": (
        "tecnico",
        "expediente",
        "terreno",
        "diseño",
        "suelo",
        "clima",
        "lluvia",
    ),
    "CONTRATACION": (
        "licitacion",
        "contrato",
        "arbitraje",
        "proceso",
        "legal",
        "norma",
        "adenda",
    ),
    "EMERGENCIA": ("covid", "pandemia", "emergencia", "sanitaria"),
}


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into runs of Unicode letters, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def first_matching_rule(text: Column, rules: Mapping[str, Sequence[str]]) -> Column:
    """Return the first label with a keyword that is a substring of the text, or null."""
    matches = [
        when(reduce(operator.or_, map(text.contains, keywords)), label)
        for label, keywords in rules.items()
    ]
    return coalesce(*matches)
