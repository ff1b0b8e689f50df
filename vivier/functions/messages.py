"""Alert message formatting and per-channel request payloads."""

from __future__ import annotations

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from vivier.functions.links import france_travail_link
from vivier.functions.text import NOT_PROVIDED, null_if_not_provided

TELEGRAM, DISCORD = "telegram", "discord"

# Markdown template for alerts sent to subscribers; placeholders are Silver column names.
ALERT_TEMPLATE = """\
🚨 *NOUVELLE OFFRE DATA (24 MOIS)* 🚨

📌 *Poste* : {titre_poste}
🏢 *Entreprise* : {nom_entreprise}
📍 *Lieu* : {localisation}
📜 *Contrat* : {duree_contrat}
💻 *Skills* : {competences_tech}
🔑 *ID Offre* : `{id_offre}`

🔗 *Postuler directement* :
{url_offre}
"""


@dataclass(frozen=True)
class Channels:
    """Alert delivery settings: the enabled channels and the target Telegram chat ID."""

    names: tuple[str, ...] = (TELEGRAM, DISCORD)
    chat_id: str = "demo-chat"

    def __post_init__(self) -> None:
        unknown = set(self.names) - {TELEGRAM, DISCORD}
        if unknown:
            raise ValueError(f"unknown channels: {sorted(unknown)}")


DEFAULT_CHANNELS = Channels()


def alert_message(template: str = ALERT_TEMPLATE) -> Column:
    """Render the template for each row, substituting defaults for missing values."""
    defaults = {
        "id_offre": F.col("id_offre"),
        "nom_entreprise": F.lit("Non renseignée"),
        "localisation": F.lit("Non renseignée"),
        "duree_contrat": F.coalesce(
            null_if_not_provided("type_contrat"), F.lit("24 mois")
        ),
        "url_offre": france_travail_link("id_offre"),
    }
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if field:
            parts.append(
                F.coalesce(
                    null_if_not_provided(field),
                    defaults.get(field, F.lit(NOT_PROVIDED)),
                )
            )
    return F.concat(*parts)


def channel_alerts(message: Column, channels: Channels) -> Column:
    """Build an array of (channel, message, payload) structs, one per configured channel."""
    # Discord marks bold text with two asterisks where Telegram uses one.
    discord_message = F.replace(message, F.lit("*"), F.lit("**"))
    telegram_body = F.struct(
        F.lit(channels.chat_id).alias("chat_id"),
        message.alias("text"),
        F.lit("Markdown").alias("parse_mode"),
    )
    channel_fields = {
        TELEGRAM: (message, F.to_json(telegram_body)),
        DISCORD: (
            discord_message,
            F.to_json(F.struct(discord_message.alias("content"))),
        ),
    }
    alerts = [
        F.struct(F.lit(name), *channel_fields[name])
        for name in dict.fromkeys(channels.names)
    ]
    alert_type = "struct<channel:string,message:string,payload:string>"
    return F.array(*[alert.cast(alert_type) for alert in alerts]).cast(
        f"array<{alert_type}>"
    )


def unclosed_markup(message: Column) -> Column:
    """Return the first unclosed Markdown delimiter, or null. Telegram rejects unclosed markup."""
    stripped = F.regexp_replace(
        message, r"\\[*_`\[]|\*[^*]*\*|_[^_]*_|`[^`]*`|\[[^\]]*\]", ""
    )
    return F.regexp_substr(stripped, F.lit(r"[*_`\[]"))


def is_delivered() -> Column:
    """Check whether a receipt reports success. Discord returns 204; timeouts have a null status."""
    status = F.col("status")
    return status.eqNullSafe(200) | (
        status.eqNullSafe(204) & (F.col("channel") == DISCORD)
    )
