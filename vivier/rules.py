"""Keyword rules for filtering offers, tagging skills and assigning geographic zones."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace

Terms = tuple[str, ...]


def _parse_terms(text: str) -> Terms:
    return tuple(term.strip() for term in text.split(","))


# Technical skills, in the order they appear in an offer's skill list.
SKILLS = _parse_terms("""
    python, sql, spark, pyspark, airflow, docker, snowflake, bigquery, dbt, tableau, power bi,
    powerbi, excel, aws, gcp, azure, git, scala, kafka, r, java, c++, nosql, mongodb
""")

# Keywords that identify an apprenticeship when the source has no flag for it.
APPRENTICESHIP_KEYWORDS = ("alternan", "apprentissage", "professionnalisation")

# Values of nature_contrat that indicate an apprenticeship.
APPRENTICESHIP_NATURES = ("apprentissage", "professionnalisation")

# Title keywords that indicate a permanent contract.
PERMANENT_CONTRACT_KEYWORDS = ("cdi",)

# Title keywords for data roles.
TITLE_KEYWORDS = ("data", "business analyst", "qualité et de la performance")

# Names of schools and training providers, which advertise courses as if they were jobs.
SCHOOL_EMPLOYERS = _parse_terms("""
    adrar, afpa, albert school, audencia, campus, cegos, cesi, cfa, cnam, datascientest, devinci,
    digital school, doranco, ece, ecole, école, edhec, efrei, emlyon, epita, epitech, escp, esd,
    esg, esme, essec, estaca, euridis, formation, grenoble em, greta, hec, igsub, iim, imc, insee,
    ionis, ironhack, iscod, isep, jedha, kaischool, kedge, la plateform, le wagon, m2i, mbway,
    neoma, openclassrooms, pigier, simplon, skema, studi, supinfo, tbs, wild code school
""")

# Description phrases that identify a school or a recruitment agency.
SCHOOL_DESCRIPTIONS = _parse_terms("""
    cabinet de recrutement, centre de formation, dans le cadre d'une formation, ecole de commerce,
    école de commerce, ecole partenaire, école partenaire, organisme de formation,
    pour le compte d'une école, spécialiste de la formation, titre rncp
""")

# Department numbers and place names around Paris and Lille.
LOCATIONS = _parse_terms("""
    75, 77, 78, 91, 92, 93, 94, 95, île-de-france, ile-de-france, paris,
    59, lille, villeneuve, roubaix, tourcoing, seclin, nord
""")

# Patterns for a two-year duration in contract labels and in free text. A space matches zero or
# more whitespace characters.
LABEL_DURATIONS = ("24 mois",)
TEXT_DURATIONS = ("24 mois", "2 ans", "24 months", "2 years")

# The two reporting zones, and the keywords that assign a location to the Lille zone.
PARIS_ZONE = "Île-de-France"
LILLE_ZONE = "Lille / Nord"
LILLE_KEYWORDS = ("59", "Lille")


@dataclass(frozen=True)
class Rules:
    """A set of screening, tagging and zone assignment rules.

    Terms match literally and are case-insensitive, except for the keywords in ``zones``. A location
    is assigned to the first zone with a matching keyword, falling back to ``default_zone``.
    """

    skills: Terms = SKILLS
    apprenticeship_hints: Terms = APPRENTICESHIP_KEYWORDS
    apprenticeship_natures: Terms = APPRENTICESHIP_NATURES
    permanent_words: Terms = PERMANENT_CONTRACT_KEYWORDS
    titles: Terms = TITLE_KEYWORDS
    school_employers: Terms = SCHOOL_EMPLOYERS
    school_descriptions: Terms = SCHOOL_DESCRIPTIONS
    locations: Terms = LOCATIONS
    label_durations: Terms = LABEL_DURATIONS
    text_durations: Terms = TEXT_DURATIONS
    zones: tuple[tuple[str, Terms], ...] = ((LILLE_ZONE, LILLE_KEYWORDS),)
    default_zone: str = PARIS_ZONE

    @property
    def fingerprint(self) -> str:
        """A short content hash of the rules, used as a key for stored results."""
        return hashlib.sha256(json.dumps(asdict(self)).encode()).hexdigest()[:16]

    def amended(
        self,
        add: Mapping[str, Iterable[str]] | None = None,
        remove: Mapping[str, Iterable[str]] | None = None,
    ) -> Rules:
        """Return a copy of these rules with terms added to, or removed from, the named lists."""
        add, remove = add or {}, remove or {}
        updates = {}
        for name in {*add, *remove}:
            removed_terms = set(remove.get(name, ()))
            terms = dict.fromkeys([*getattr(self, name), *add.get(name, ())])
            updates[name] = tuple(term for term in terms if term not in removed_terms)
        return replace(self, **updates)

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse rules from a JSON object; ``zones`` maps names to keywords, and omitted fields use defaults."""
        config = json.loads(text)
        for name, value in config.items():
            if name == "zones":
                config[name] = tuple(
                    (zone, tuple(keywords)) for zone, keywords in value.items()
                )
            elif name != "default_zone":
                if not isinstance(value, list):
                    raise ValueError(f"{name} must be a list of terms")
                config[name] = tuple(value)
        return cls(**config)


DEFAULT_RULES = Rules()
