"""Keyword lists that define intent signals and risk factors.

All terms are lowercase and matched as plain substrings, so "hr" also matches "three".
"""

from dataclasses import dataclass

# Phrases that put the recipient under time pressure.
URGENCY_TERMS = (
    "urgent",
    "immediate",
    "asap",
    "emergency",
    "critical",
    "24 hours",
    "24h",
    "hours left",
    "deadline",
    "expire",
    "suspend",
    "closure",
    "terminate",
    "act now",
    "hurry",
    "limited time",
    "expires today",
    "final notice",
    "last chance",
)

# Institutions, brands and departments that a sender may impersonate.
AUTHORITY_TERMS = (
    "security team",
    "it department",
    "help desk",
    "support team",
    "admin",
    "administrator",
    "bank",
    "irs",
    "government",
    "microsoft",
    "apple",
    "google",
    "amazon",
    "paypal",
    "linkedin",
    "facebook",
    "instagram",
    "twitter",
    "github",
    "gitlab",
    "security",
    "compliance",
    "legal",
    "hr",
    "human resources",
    "verification",
    "account team",
    "billing",
    "fraud prevention",
)

# Claimed sender identities, highest priority first.
IDENTITY_TERMS = (
    "security team",
    "support team",
    "admin team",
    "it team",
    "help desk",
    "customer service",
    "verification team",
    "fraud team",
    "compliance team",
    "billing department",
)

# Actions requested of the recipient, highest priority first.
ACTION_TERMS = (
    "click",
    "verify",
    "confirm",
    "update",
    "provide",
    "enter",
    "submit",
    "login",
    "sign in",
    "download",
    "open",
    "visit",
    "go to",
    "follow",
    "access",
    "reset",
    "change",
    "validate",
    "authenticate",
    "unlock",
    "restore",
    "activate",
)

DICTIONARIES = {
    "urgency": URGENCY_TERMS,
    "authority": AUTHORITY_TERMS,
    "identity": IDENTITY_TERMS,
    "action": ACTION_TERMS,
}

# Terms that mark a claimed identity as privileged.
PRIVILEGED_ROLE_TERMS = ("security", "support", "admin", "billing", "verify", "account")

# Terms that mark an urgency signal as strong.
PRESSURE_TERMS = (
    "urgent",
    "immediate",
    "now",
    "asap",
    "emergency",
    "critical",
    "24h",
    "hours",
    "deadline",
    "expire",
    "suspend",
    "closure",
    "terminate",
    "hurry",
    "limited time",
)

# URL terms that indicate a credential page.
CREDENTIAL_LINK_TERMS = (
    "verify",
    "login",
    "signin",
    "account",
    "secure",
    "update",
    "confirm",
    "validate",
    "authenticate",
    "reset",
    "recover",
    "unlock",
    "restore",
    "activate",
)


@dataclass(frozen=True)
class Factor:
    """A risk factor that triggers when its intent graph field contains any of its terms."""

    name: str
    field: str
    terms: tuple[str, ...]
    weight: int

    def fires_on(self, phrase: str) -> bool:
        """Return whether a dictionary phrase in the intent graph would trigger this factor."""
        return any(term in phrase for term in self.terms)


# The five factors in reporting order, with their default weights.
IDENTITY_FACTOR = Factor(
    "claimed_identity_mismatch", "claimed_identity", PRIVILEGED_ROLE_TERMS, 25
)
URGENCY_FACTOR = Factor("urgency_high", "urgency_signals", PRESSURE_TERMS, 30)
AUTHORITY_FACTOR = Factor(
    "authority_spoof", "authority_signals", AUTHORITY_TERMS[:25], 20
)
PAYLOAD_FACTOR = Factor("payload_links", "payload_targets", CREDENTIAL_LINK_TERMS, 15)
ACTION_FACTOR = Factor("action_request", "requested_action", ACTION_TERMS[:17], 10)

FACTORS = (
    IDENTITY_FACTOR,
    URGENCY_FACTOR,
    AUTHORITY_FACTOR,
    PAYLOAD_FACTOR,
    ACTION_FACTOR,
)
FACTOR_NAMES = tuple(factor.name for factor in FACTORS)
STANDARD_WEIGHTS = {factor.name: factor.weight for factor in FACTORS}
