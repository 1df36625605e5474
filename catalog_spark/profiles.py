"""Per-marketplace constants: hosts, paging limits and price-band settings."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    """What a discovery walk needs to know about one marketplace.

    ``cap`` is the number of listed items one price band can show before the site's paging
    limit hides the rest: ``page_size * page_cap``.
    """

    marketplace: str
    host: str
    page_size: int
    page_cap: int
    max_price: int = 10_000_000

    @property
    def cap(self) -> int:
        return self.page_size * self.page_cap


# Listing paging limits of the two marketplaces: 60 items on at most 100 pages, and
# 40 items on at most 20 pages. Both start band splitting from a ceiling of 10,000,000.
PASARNUSA = Profile("pasarnusa", "https://www.pasarnusa.example", page_size=60, page_cap=100)
BELANJAKU = Profile("belanjaku", "https://www.belanjaku.example", page_size=40, page_cap=20)

PROFILES = {p.marketplace: p for p in (PASARNUSA, BELANJAKU)}

# URL pieces of the pasarnusa site.
PASARNUSA_CATEGORY_PREFIX = "https://www.pasarnusa.example/p/"
PASARNUSA_LISTING_COUNT_CLASS = "css-7qk2rd"
PASARNUSA_STATE_MARKER = "window.__cache="
PASARNUSA_STATE_END = "}};"
PASARNUSA_ROOTS_KEY = "$ROOT_QUERY.categoryAllList"
PASARNUSA_SEARCH_KEY = "$ROOT_QUERY.searchProduct"

# URL pieces of the belanjaku site.
BELANJAKU_SEARCH_URL = "https://www.belanjaku.example/backend/search/products"
BELANJAKU_PRODUCT_URL = "https://www.belanjaku.example/backend/product-detail/products"
BELANJAKU_CONTAINER_CLASS = "categories"
BELANJAKU_LINK_CLASS = "category__name-level-4"
BELANJAKU_EMPTY_STATUS = 422
