"""Plain Python reference implementations used to verify the Spark code."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from itertools import groupby

import numpy as np
import regex

NUMBER = regex.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def strip(text: str) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def label(text: str) -> str:
    return "".join(
        "".join(run).capitalize() for _, run in groupby(strip(text), str.isalpha)
    )


def remove_control_chars(text: str) -> str:
    return "".join(
        char for char in text if char in "\t\n\r" or unicodedata.category(char) != "Cc"
    )


def clean_label(text: str) -> str:
    return remove_control_chars(label(text))


def parse_double(text: str) -> float | None:
    text = strip(text)
    return (
        float(text) if NUMBER.fullmatch(text) and math.isfinite(float(text)) else None
    )


def amount(text: str) -> float | None:
    return parse_double(
        regex.sub(
            r"(?i)\p{White_Space}*aprox", "", text.replace("$", "").replace("~", "")
        )
    )


def first_number(text: str) -> float | None:
    match = regex.search(r"[0-9]+\.?[0-9]*", text)
    return parse_double(match[0]) if match else None


def parse_bigint(text: str) -> int | None:
    match = NUMBER.fullmatch(strip(text))
    if match and Decimal(match[1]) == 0:
        return 0
    # Check the magnitude first, since Decimal raises on extreme exponents.
    if not match or not 0.1 < abs(float(match[0])) < 1e20:
        return None
    value = Decimal(match[0])
    return (
        int(value)
        if -(2**63) <= value < 2**63 and value == value.to_integral_value()
        else None
    )


def parse_mixed_date(text: str) -> date | None:
    year = "(?P<year>[0-9]{4})"
    month = "(?P<month>[0-9]{1,2})"
    day = "(?P<day>[0-9]{1,2})"
    match = regex.fullmatch(f"{year}-{month}-{day}|{day}/{month}/{year}", text)
    try:
        return (
            date(**{part: int(digits) for part, digits in match.groupdict().items()})
            if match
            else None
        )
    except ValueError:
        return None


def normalize_phone(text: str) -> str | None:
    digits = (
        regex.sub(r"\p{White_Space}", "", text).removeprefix("+").removesuffix(".0")
    )
    return f"+56{digits[-9:]}" if regex.fullmatch(r"(56)?[0-9]{9}", digits) else None


def repair(
    values: Sequence[float | None], strategy: str | None, multiplier: float | None
) -> list[float | None]:
    non_null = [value for value in values if value is not None]
    if not non_null:
        return list(values)
    fill_value = {
        "median": float(np.median(non_null)),
        "mean": float(np.mean(non_null)),
        None: None,
    }[strategy]
    imputed = [fill_value if value is None else value for value in values]
    if multiplier is None:
        return imputed
    q1, median, q3 = np.quantile(
        [value for value in imputed if value is not None], [0.25, 0.5, 0.75]
    ).tolist()
    lower_bound = q1 - multiplier * (q3 - q1)
    upper_bound = q3 + multiplier * (q3 - q1)
    return [
        value if value is None or lower_bound <= value <= upper_bound else median
        for value in imputed
    ]


def repair_until_stable(values: Sequence[float], max_passes: int = 100) -> list[tuple]:
    values, history = np.array(values), []
    while len(values) and len(history) < max_passes and (not history or history[-1][4]):
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75]).tolist()
        is_outlier = (values < q1 - 1.5 * (q3 - q1)) | (values > q3 + 1.5 * (q3 - q1))
        values = np.where(is_outlier, median, values)
        history.append(
            (
                len(history) + 1,
                q1,
                median,
                q3,
                int(is_outlier.sum()),
                float(values.mean()),
            )
        )
    return history


def clip_by_zscore(values: Sequence[float]) -> tuple:
    inliers, n_passes = np.array(values), 0
    while (
        inliers.min() < inliers.max()
        and (is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
    ):
        inliers = inliers[~is_outlier]
        n_passes = n_passes + 1
    return (
        len(values),
        n_passes,
        len(inliers),
        *map(float, (inliers.mean(), inliers.std(), inliers.min(), inliers.max())),
    )


def components(edges: Iterable[tuple]) -> set[frozenset]:
    groups: dict[object, set] = {}
    for a, b in edges:
        smaller, larger = sorted((groups.get(a, {a}), groups.get(b, {b})), key=len)
        larger |= smaller
        groups.update(dict.fromkeys([a, b, *smaller], larger))
    return {
        frozenset(group)
        for group in {id(group): group for group in groups.values()}.values()
    }
