"""Column expressions for building job application URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vivier.functions.text import PLACEHOLDERS, to_column

# Base URLs of the job boards' offer pages; the offer ID is appended.
LINKEDIN_PAGE = "https://www.linkedin.com/jobs/view/"
FRANCE_TRAVAIL_PAGE = "https://candidat.francetravail.fr/offres/recherche/detail/"


def france_travail_link(offer_id: Column | str) -> Column:
    """Build the candidate-facing URL for a France Travail offer."""
    return F.concat(F.lit(FRANCE_TRAVAIL_PAGE), offer_id)


def application_link(url: Column | str, offer_id: Column | str) -> Column:
    """Return the source URL if it is usable, otherwise build one from the offer ID.

    France Travail URLs are always rebuilt so that they point to the candidate-facing page. IDs of
    nine or more digits are assumed to be LinkedIn IDs.
    """
    url = to_column(url)
    offer_id = to_column(offer_id)
    is_usable = ~url.isin("", *PLACEHOLDERS) & ~F.lower(url).contains("francetravail")
    return (
        F.when(is_usable, url)
        .when(
            offer_id.rlike(r"\A[0-9]{9,}\z"), F.concat(F.lit(LINKEDIN_PAGE), offer_id)
        )
        .otherwise(france_travail_link(offer_id))
    )
