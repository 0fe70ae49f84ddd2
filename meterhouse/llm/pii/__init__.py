"""PII detection and redaction: fixed rules for unambiguous formats, gradient-boosted trees for the rest."""

from meterhouse.llm.pii.detector import (
    PersonalDataModel,
    find_personal_data,
    fit_personal_data_model,
)
from meterhouse.llm.pii.surrogates import surrogate_examples

__all__ = [
    "PersonalDataModel",
    "find_personal_data",
    "fit_personal_data_model",
    "surrogate_examples",
]
