"""Adapter for a caller-supplied analyser (for example a morphological one).

The analyser is a plain Python callable from text to a list of words. It runs
inside an iterator ``pandas_udf``, so rows reach Python in Arrow batches and
the analyser (which may be costly to build) is set up once per batch stream,
not once per row.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from issuepulse.functions.text import PARTICLES, strip_tags

# Ship this module's functions to the Python workers by value, so executors
# need no installed copy of the package to run the adapter.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RUN = re.compile("[가-힣a-zA-Z]+")
_BY_LENGTH = sorted(PARTICLES, key=len, reverse=True)


def particle_nouns(text: str) -> list[str]:
    """A light analyser: each letter run without its longest trailing particle.

    A run that is only a particle stays whole.
    """
    nouns = []
    for run in _RUN.findall(text):
        for particle in _BY_LENGTH:
            if run.endswith(particle):
                run = run[: -len(particle)] or run
                break
        nouns.append(run)
    return nouns


def analyser_tokenizer(analyse: Callable[[str], list[str]]) -> Callable[[Column], Column]:
    """A tokenizer ``Column -> Column`` that strips tags and runs ``analyse``."""

    @pandas_udf(T.ArrayType(T.StringType()))
    def analyse_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for titles in batches:
            yield titles.map(lambda t: None if t is None else list(analyse(t)))

    return lambda title: analyse_batches(strip_tags(title))
