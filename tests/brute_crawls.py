"""Plain Python versions of the crawl and market jobs, built on those of the single steps."""

from __future__ import annotations

import json
from collections import defaultdict

from tests import brute as B


def feed_field_coverage(folder):
    numbers = {"price", "strike_price", "stock", "rating", "review_count", "view_count", "sale_count"}
    feeds = defaultdict(list)
    for r in B.rows(folder, "feed_lines"):
        members = B.load_obj(B.strip(r["line"]))
        if members is not None:
            _, name, stamp, _ = r["path"].split("/")
            feeds[(name.removesuffix("_products"), stamp)].append((members, B.feed_row(members)))
    out = []
    for feed, lines in feeds.items():
        for f in B.PRODUCT_FIELDS:
            values = [row[f] for _, row in lines]
            filled = sum(v is not None and v != [] and not (isinstance(v, str) and not v.strip()) for v in values)
            lost = sum(m.get(f) is not None and row[f] is None for m, row in lines) if f in numbers else 0
            out.append((*feed, f, len(lines), filled, lost))
    return out


def category_market_report(folder):
    prices, latest = defaultdict(list), {}
    for name, at in (("variant_rows", 5), ("single_product_rows", 4)):
        for row in getattr(B, name)(folder):
            prices[row[:2]].append(row[at])
    parents = {row[:2]: row for row in B.layout_parent_fields(folder)}
    for r, pos, layout in B.layouts(folder):
        url = layout.get("basicInfo").get("url") if layout.get("basicInfo") is not None else None
        p = parents[(r["page_key"], pos)]
        latest.setdefault((B.PN, url), []).append((r["seq"], pos, p[3], p[5], p[12], prices[(r["page_key"], pos)]))
    by_key = {r["page_key"]: r for r in B.captures(folder)}
    for row in B.summary_rows(folder):
        r = by_key[row[0]]
        if "defaultItemSku=" in r["url"]:
            latest.setdefault((B.BL, row[2]), []).append((r["seq"], 1, row[9], row[11], row[16], [row[4]]))
    groups = defaultdict(list)
    for (market, url), documents in latest.items():
        if url is not None:
            _, _, shop, categories, sold, own = max(documents, key=lambda d: d[:2])
            price = min((p for p in own if p is not None), default=None)
            for i in range(len(categories or [])):
                groups[(market, " > ".join(categories[:i + 1]))].append((shop, price, sold or 0))
    out = []
    for key, ps in groups.items():
        priced = sorted(p for _, p, _ in ps if p is not None)
        out.append((*key, len(ps), len({s for s, _, _ in ps} - {None}), priced[(len(priced) - 1) // 2] if priced else None,
                    sum(n for *_, n in ps), sum((p or 0) * n for _, p, n in ps)))
    return out


def match_offers(folder):
    last = {}
    for r in B.captures(folder):
        if r["stage"] != "discovery" or r["status"] != 200 or r["body"] is None:
            continue
        if r["marketplace"] == B.PN:
            state = B.state_of(r["body"])
            names = {e.get("url"): e.get("name") for _, e in state or [] if isinstance(e, B._Obj)}
            offers = [(pos, url, names.get(url), B.price_text(price)) for pos, url, price in B.state_urls(r["body"]) or []]
        else:
            found = B.json_urls(r["body"])
            products = json.loads(r["body"])["data"]["products"] if found else []
            offers = [(pos, fid, products[pos - 1].get("name"), B.trunc_of(price)) for pos, _, fid, price in found or []]
        for pos, key, name, price in offers:
            if key is not None:
                last.setdefault((r["marketplace"], key), []).append(((-r["seq"], pos), name, price))
    sides = {B.PN: [], B.BL: []}
    for (market, key), seen in last.items():
        _, name, price = min(seen, key=lambda s: s[0])
        words = set((name or "").lower().split())
        if words and price is not None:
            sides[market].append((key, price, words))
    out = []
    for url, price, words in sides[B.PN]:
        like = [(-len(words & w) / len(words | w), p, i) for i, p, w in sides[B.BL] if 5 * len(words & w) >= 3 * len(words | w)]
        if like:
            unlike, other_price, other = min(like)
            out.append((url, price, other, other_price, -unlike, other_price - price))
    return out


def seed_crawl_run(folder):
    pages = {r["page_key"]: r for r in B.rows(folder, "category_pages")}
    trees, links = defaultdict(set), defaultdict(set)
    for key, *_, slug in B.pasarnusa_category_leaves(folder):
        if slug:
            trees[(pages[key]["fetched_at"], key)].add(slug)
    for key, _, url in B.belanjaku_category_links(folder):
        if url:
            links[(pages[key]["url"], pages[key]["fetched_at"], key)].add(url)
    latest = {k[0]: v for k, v in sorted(links.items())}
    urls = {url for url, _ in B.load_category_seeds(folder)}.union(*latest.values())
    slugs = trees[max(trees)] if trees else set()
    return [("pasarnusa_discovery:start_urls", s) for s in slugs] + [("belanjaku_discovery:start_urls", u) for u in urls]


def listing_changes(folder):
    counts = {row[0]: row[1] for row in B.listing_counts(folder)}
    listed = defaultdict(set)
    for key, _, url in B.listing_urls_from_state(folder) + B.listing_urls_from_json(folder):
        listed[key].add(url)
    crawls = defaultdict(lambda: {"at": [], "n": {}, "urls": {True: set(), False: set()}})
    for r in B.captures(folder):
        if r["stage"] != "discovery":
            continue
        category, lo, hi, page = B.band(r["marketplace"], r["url"])
        if category is None:
            continue
        c = crawls[(r["marketplace"], category, r["run_id"])]
        c["at"].append(r["fetched_at"])
        c["urls"][hi is None] |= listed[r["page_key"]] - {None}
        n = counts.get(r["page_key"])
        if page == 1 and (lo, hi) in ((0, 10**7), (10**7, None)) and n is not None and not (r["status"] == 200 and r["body"] is None):
            c["n"][hi is None] = max(n, c["n"].get(hi is None, 0))
    by_category = defaultdict(list)
    for (market, category, run), c in crawls.items():
        if len(c["n"]) == 2 and all(len(c["urls"][k]) >= n for k, n in c["n"].items()):
            by_category[(market, category)].append((max(c["at"]), run, c["urls"][True] | c["urls"][False]))
    out = []
    for key, done in by_category.items():
        done.sort(key=lambda c: c[:2])
        for (_, _, before), (_, run, now) in zip(done, done[1:]):
            out += [(run, *key, u, "new") for u in now - before] + [(run, *key, u, "gone") for u in before - now]
    return out


def trace_discovered_products(folder):
    outcomes = {row[0]: row[-1] for row in B.classify_responses(folder)}
    with_rows = {row[:2] for row in B.variant_rows(folder) + B.single_product_rows(folder)}
    with_rows |= {(row[0], 1) for row in B.summary_rows(folder)}
    lookups = defaultdict(set)
    for r in B.captures(folder):
        if r["stage"] != "products":
            continue
        if r["marketplace"] == B.BL and r["method"] == "GET":
            lookups[r["url"]].add((r["page_key"], 1))
        elif r["marketplace"] == B.PN and r["method"] == "POST" and r["request_body"]:
            for pos, x in enumerate(json.loads(r["request_body"]), 1):
                lookups[(x["variables"]["shopDomain"], x["variables"]["productKey"])].add((r["page_key"], pos))
    out = []
    for market in (B.PN, B.BL):
        for run, url, _ in B.discovery(folder, market):
            mine = lookups.get(B.keys_of(url) if market == B.PN else url, set())
            outcome = ("ok" if mine & with_rows else "no_rows" if any(outcomes[k] != "error" for k, _ in mine)
                       else "failed" if mine else "unfetched")
            out.append((run, market, url, len({k for k, _ in mine}), outcome))
    return out


def map_categories(folder):
    counts, listed = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for r in B.captures(folder):
        category = B.band(r["marketplace"], r["url"])[0] if r["stage"] == "discovery" and r["status"] == 200 else None
        if category is None:
            continue
        if r["marketplace"] == B.PN:
            for _, url, _ in B.state_urls(r["body"]) or []:
                listed[url].add(category)
        else:
            for _, _, other, _ in B.json_urls(r["body"]) or []:
                listed[other].add(category)
    pairs = defaultdict(set)
    for url, _, other, *_ in match_offers(folder):
        for category in listed[url]:
            pairs[category].add(url)
            for theirs in listed[other]:
                counts[category][theirs].add(url)
    out = []
    for category, urls in pairs.items():
        n, best = min(((-len(u), c) for c, u in counts[category].items()), default=(0, None))
        out.append((category, len(urls), best, -n, -n / len(urls)))
    return out


def refresh_product_prices(folder):
    times, documents, listings = {r["page_key"]: r for r in B.captures(folder)}, {}, {}
    own = {(r["page_key"], i): (lay.get("basicInfo") or {}).get("url") for r, i, lay in B.layouts(folder)}
    for (_, page_key, pos, _), row in B.ordered_products(folder):
        r = times[page_key]
        if row["marketplace"] == B.BL:
            key = (B.BL, r["url"]) if "defaultItemSku=" in r["url"] and row["url"] is not None else None
        else:
            key = (B.PN, own[page_key, pos]) if own[page_key, pos] is not None and row["url"] is not None else None
        if key:
            documents.setdefault(key, {}).setdefault((r["fetched_at"], page_key, -pos), []).append(row["price"])
    for r in times.values():
        if r["stage"] == "discovery" and r["status"] == 200:
            places = [(pos, url, B.price_text(price)) for pos, url, price in B.state_urls(r["body"]) or []] if r["marketplace"] == B.PN else [
                (pos, url, B.trunc_of(price)) for pos, url, _, price in B.json_urls(r["body"]) or []]
            for pos, url, price in places:
                if url is not None and price is not None:
                    at = (r["fetched_at"], r["page_key"], -pos)
                    listings[r["marketplace"], url] = max(listings.get((r["marketplace"], url), (at, price)), (at, price))
    out = []
    for key, found in documents.items():
        at = max(found)
        fetched = min((p for p in found[at] if p is not None), default=None)
        seen = listings.get(key)
        out.append((*key, fetched, *((seen[1], seen[0][0]) if seen and seen[0][0] > at[0] else (fetched, at[0]))))
    return [(*r[:4], r[4].replace(tzinfo=None).isoformat()) for r in out]


def pasarnusa_queue_run(folder):
    """Product rows of the runs whose discovery queue is as captured."""
    wanted = {(run, *B.keys_of(url)) for run, url, _ in B.discovery(folder, B.PN)}
    rows, latest = defaultdict(list), {}
    for (_, page_key, pos, _), row in B.ordered_products(folder):
        if row["marketplace"] == B.PN and row["url"] is not None:
            rows[page_key, pos].append(row)
    for r in B.captures(folder):
        if r["marketplace"] == B.PN and r["stage"] == "products" and r["status"] == 200:
            for pos, one in enumerate(json.loads(r["request_body"] or "[]"), 1):
                key = (r["run_id"], one["variables"]["shopDomain"], one["variables"]["productKey"])
                if key in wanted and (r["page_key"], pos) in rows:
                    latest[key] = max(latest.get(key, (-1,)), (r["seq"], r["page_key"], pos))
    return [(key[0], *(row[f] for f in B.PRODUCT_FIELDS)) for key, at in latest.items() for row in rows[at[1:]]]


def belanjaku_queue_run(folder):
    rows = {at[1]: row for at, row in B.ordered_products(folder) if row["marketplace"] == B.BL and row["url"] is not None}
    latest, siblings = {}, defaultdict(list)
    for r in B.captures(folder):
        if r["page_key"] in rows:
            latest[r["run_id"], r["url"]] = max(latest.get((r["run_id"], r["url"]), (-1,)), (r["seq"], r["page_key"]))
    for page_key, _, url in B.sibling_variant_requests(folder):
        siblings[page_key].append(url)
    pages = {(run, *latest[run, url]) for run, url, _ in B.discovery(folder, B.BL) if (run, url) in latest}
    pages |= {(run, *latest[run, url]) for run, _, page_key in list(pages) for url in siblings[page_key] if (run, url) in latest}
    first = {}
    for run, seq, page_key in sorted(pages):
        first.setdefault((run, rows[page_key]["url"]), (run, *(rows[page_key][f] for f in B.PRODUCT_FIELDS)))
    return list(first.values())
