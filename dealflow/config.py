"""Configuration shared by all jobs: affiliate settings, the network list and time defaults."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# The eight affiliate networks, in the order the repair step tries them when it infers a
# missing network from a target URL.
NETWORKS: tuple[str, ...] = ("kabum", "ali", "adidas", "amzn", "meli", "shopee", "terabyte", "netshoes")

# Reference time used when a job is not given one ("now" of a reproducible run).
DEFAULT_AS_OF = datetime(2024, 1, 31, 0, 0, 0, tzinfo=timezone.utc)

# Local calendar of the site: dates, "today" and "yesterday" are judged in this zone.
LOCAL_ZONE = "America/Sao_Paulo"

# Display constants of the site: fallback audience size, fallback feed image and title,
# fallback redirect title.
AUDIENCE_FALLBACK_MEMBERS = 620
PROMO_PLACEHOLDER_IMAGE = "assets/logo_sem_fundo.png"
PROMO_PLACEHOLDER_TITLE = "Promoção publicada no grupo"
REDIRECT_DEFAULT_TITLE = "Abrindo oferta"

# Field limits of the click log: referrer, page URL and user agent, in characters.
CLICK_REFERRER_LIMIT = 2048
CLICK_PAGE_URL_LIMIT = 2048
CLICK_USER_AGENT_LIMIT = 512

# Engagement tracking constants: session gap and click cooldown.
SESSION_GAP_MS = 30 * 60 * 1000
CLICK_COOLDOWN_MS = 1200


@dataclass(frozen=True)
class AwinAdvertiser:
    """An advertiser reached through the Awin wrapper: its network, advertiser id and domain."""

    network: str
    advertiser_id: str
    domain: str


@dataclass(frozen=True)
class AffiliateSettings:
    """Affiliate identifiers of the site. They are configuration, never hard-wired in queries."""

    amazon_tag: str = "demo-20"
    retired_amazon_tags: tuple[str, ...] = ("old1-20", "old2-20")
    awin_publisher_id: str = "1000"
    awin_advertisers: tuple[AwinAdvertiser, ...] = field(
        default_factory=lambda: (
            AwinAdvertiser("kabum", "11", "kabum.com.br"),
            AwinAdvertiser("ali", "12", "aliexpress.com"),
            AwinAdvertiser("adidas", "13", "adidas.com.br"),
        )
    )
    netshoes_domain: str = "netshoes.com.br"
    # Merchant hosts (domain or any subdomain) accepted by the redirect page per network.
    amazon_domains: tuple[str, ...] = ("amazon.com.br", "amazon.com")
    meli_domains: tuple[str, ...] = ("mercadolivre.com.br", "mercadolivre.com", "mercadolibre.com", "meli.la")
    shopee_domains: tuple[str, ...] = ("shopee.com.br", "shope.ee")
    terabyte_domains: tuple[str, ...] = ("terabyteshop.com.br",)

    def advertiser(self, network: str) -> AwinAdvertiser | None:
        for adv in self.awin_advertisers:
            if adv.network == network:
                return adv
        return None


DEFAULT_SETTINGS = AffiliateSettings()
