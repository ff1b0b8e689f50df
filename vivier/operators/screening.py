"""The seven screening checks that an offer must pass.

Each check is a row-level predicate, so the result never depends on other offers in the batch.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vivier.functions.text import (
    contains_any,
    contains_any_phrase,
    has_word,
    concat_lower,
)
from vivier.rules import DEFAULT_RULES, Rules


def is_apprenticeship(rules: Rules) -> Column:
    """Check the job board's apprenticeship flag, falling back to the contract nature if null."""
    matches_nature = contains_any(
        concat_lower("nature_contrat"), rules.apprenticeship_natures
    )
    return F.coalesce("alternance", matches_nature)


def is_not_titled_permanent(rules: Rules) -> Column:
    """Check that the title does not indicate a permanent job."""
    return ~has_word(concat_lower("intitule"), *rules.permanent_words)


def has_target_title(rules: Rules) -> Column:
    """Check that the title contains one of the target roles."""
    return contains_any(concat_lower("intitule"), rules.titles)


def has_direct_employer(rules: Rules) -> Column:
    """Check that the employer is not a known school. An offer without an employer passes."""
    return ~contains_any(concat_lower("entreprise_nom"), rules.school_employers)


def has_direct_description(rules: Rules) -> Column:
    """Check that the description contains no terms indicating a school or an agency."""
    return ~contains_any(concat_lower("description"), rules.school_descriptions)


def has_target_location(rules: Rules) -> Column:
    """Check that the location matches one of the target areas."""
    return contains_any(concat_lower("lieu_libelle"), rules.locations)


def has_target_duration(rules: Rules) -> Column:
    """Check that the contract label, title or description contains a target duration."""
    return (
        contains_any_phrase(concat_lower("type_contrat_libelle"), rules.label_durations)
        | contains_any_phrase(concat_lower("intitule"), rules.text_durations)
        | contains_any_phrase(concat_lower("description"), rules.text_durations)
    )


# Checks by name, in report order. None of them ever evaluates to null.
SCREENING_CHECKS: dict[str, Callable[[Rules], Column]] = {
    "apprenticeship": is_apprenticeship,
    "permanent": is_not_titled_permanent,
    "title": has_target_title,
    "employer": has_direct_employer,
    "description": has_direct_description,
    "location": has_target_location,
    "duration": has_target_duration,
}

# The term lists in Rules that each check depends on.
TERM_LISTS_BY_CHECK = {
    "apprenticeship": ("apprenticeship_natures",),
    "permanent": ("permanent_words",),
    "title": ("titles",),
    "employer": ("school_employers",),
    "description": ("school_descriptions",),
    "location": ("locations",),
    "duration": ("label_durations", "text_durations"),
}


def passes(
    rules: Rules = DEFAULT_RULES, tests: Sequence[str] = tuple(SCREENING_CHECKS)
) -> Column:
    """Combine the named checks with AND. The expensive description check runs last."""
    cheap_first = sorted(tests, key=lambda name: name == "description")
    return reduce(
        operator.and_,
        [SCREENING_CHECKS[name](rules) for name in cheap_first],
        F.lit(True),
    )


def get_changed_checks(old_rules: Rules, new_rules: Rules) -> list[str]:
    """Return the checks whose term lists differ between the two rule sets."""
    return [
        check
        for check, term_lists in TERM_LISTS_BY_CHECK.items()
        if any(
            getattr(old_rules, name) != getattr(new_rules, name) for name in term_lists
        )
    ]


def screen_offers(
    offers: DataFrame,
    rules: Rules = DEFAULT_RULES,
    tests: Sequence[str] = tuple(SCREENING_CHECKS),
) -> DataFrame:
    """Return the flattened offers that pass the named checks."""
    return offers.filter(passes(rules, tests))
