"""Model input signatures: the names and data types of a model's input columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from modelyard.operators.cleaning import require_columns

_NUMERIC_TYPES = {"tinyint", "smallint", "int", "bigint", "float", "double", "decimal"}


class SignatureError(ValueError):
    """Raised when a DataFrame does not match the input schema a model was trained on."""


def is_numeric(data_type: str) -> bool:
    """Return whether a type string from ``DataFrame.dtypes`` is numeric."""
    return data_type.partition("(")[0] in _NUMERIC_TYPES


@dataclass(frozen=True)
class Signature:
    """Input column names and data types. Inputs are always resolved by name, never by position."""

    inputs: Mapping[str, str]

    @classmethod
    def of(cls, df: DataFrame, names: Iterable[str]) -> Signature:
        """Infer a signature from the named columns of ``df``."""
        names, dtypes = list(names), dict(df.dtypes)
        require_columns(df, names)
        return cls({name: dtypes[name] for name in names})

    @property
    def numbers(self) -> list[str]:
        return [
            name for name, data_type in self.inputs.items() if is_numeric(data_type)
        ]

    @property
    def texts(self) -> list[str]:
        return [
            name for name, data_type in self.inputs.items() if not is_numeric(data_type)
        ]

    def check(self, df: DataFrame) -> None:
        """Raise ``SignatureError`` on missing columns or type mismatches. Numeric types are interchangeable."""
        dtypes, errors = dict(df.dtypes), []
        for name, expected in self.inputs.items():
            if name not in dtypes:
                errors.append(f"{name} is missing")
            elif dtypes[name] != expected and not (
                is_numeric(dtypes[name]) and is_numeric(expected)
            ):
                errors.append(f"{name} is {dtypes[name]}, not {expected}")
        if errors:
            raise SignatureError("; ".join(errors))
