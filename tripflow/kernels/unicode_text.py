"""Unicode normalisation, for which Spark has no built-in function."""

import unicodedata

import pandas as pd


def without_accents_and_case(names: pd.Series) -> pd.Series:
    def normalise(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        return "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        ).lower()

    return names.map(normalise, na_action="ignore")
