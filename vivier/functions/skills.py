"""Extract skills from text and parse stored skill lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vivier.functions.text import (
    find_words,
    concat_lower,
    null_if_not_provided,
    trim_spaces,
)
from vivier.rules import DEFAULT_RULES, Rules

SEPARATOR = ", "


def extract_skills(rules: Rules = DEFAULT_RULES) -> Column:
    """Find whole-word skill matches in a flattened offer's title or description, in rule order."""
    return find_words(concat_lower("intitule", "description"), rules.skills)


def parse_skill_set(skill_list: Column | str = "competences_tech") -> Column:
    """Parse a skill list into a sorted array of distinct non-empty skills; empty if missing."""
    text = trim_spaces(F.coalesce(null_if_not_provided(skill_list), F.lit("")))
    skills = F.split(F.regexp_replace(text, r"\p{Zs}*+,\p{Zs}*+", ","), ",")
    return F.sort_array(F.array_distinct(F.array_remove(skills, "")))
