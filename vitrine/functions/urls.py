"""URL handling as native column expressions: product ids, search URLs, resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a product URL: origin, slug, '/dp/', a 10-character product id and an
# optional search rank.
PRODUCT_URL = r"^https?://[^/]+/([^/?#]+)/dp/([0-9A-Z]{10})(/ref=sr_1_([0-9]+))?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_id(url: Column | str) -> Column:
    """The 10 characters after the first '/dp/' when all are uppercase letters or digits."""
    u = _col(url)
    pos = F.instr(u, "/dp/")
    cand = F.substring(u, pos + 4, 10)
    return F.when((pos > 0) & cand.rlike(r"^[0-9A-Z]{10}$"), cand)


def canonical_product_url(url: Column | str, origin: str) -> Column:
    """``<origin>/dp/<product id>`` for any product URL on the shop's host, so that slugs, ranks and queries don't matter."""
    pid = product_id(url)
    return F.when((host(url) == origin.split("://", 1)[-1].lower()) & pid.isNotNull(), F.concat(F.lit(f"{origin}/dp/"), pid))


def split_product_url(url: Column | str) -> tuple[Column, Column, Column]:
    """(slug, product_id, rank) of a product URL; all NULL when it has another shape."""
    u = _col(url)
    ok = u.rlike(PRODUCT_URL)
    slug = F.when(ok, F.regexp_extract(u, PRODUCT_URL, 1))
    pid = F.when(ok, F.regexp_extract(u, PRODUCT_URL, 2))
    rank_txt = F.regexp_extract(u, PRODUCT_URL, 4)
    rank = F.when(ok & (rank_txt != ""), rank_txt.try_cast("int"))
    return slug, pid, rank


def form_encode(text: Column | str) -> Column:
    """application/x-www-form-urlencoded: space as '+', bytes outside
    A-Z a-z 0-9 - _ . ~ as uppercase %XX of UTF-8.

    Spark's url_encode keeps '*' and escapes '~'; both are put right."""
    enc = F.url_encode(_col(text))
    return F.replace(F.replace(enc, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def search_url(origin: Column, keyword_encoded: Column, page_no: Column, extra: Column) -> Column:
    """origin/s?k=<keyword>&page=<n>[&<extra params>]."""
    base = F.concat(origin, F.lit("/s?k="), keyword_encoded, F.lit("&page="), page_no.cast("string"))
    return F.when(extra.isNull(), base).otherwise(F.concat(base, F.lit("&"), extra))


def absolutize(href: Column, origin: Column) -> Column:
    """Prefix the site origin unless the link is already absolute (http:// or https://)."""
    return F.when(
        href.startswith("http://") | href.startswith("https://"), href
    ).otherwise(F.concat(origin, href))


def cut_query(href: Column) -> Column:
    """The link up to, not including, its first '?'."""
    return F.substring_index(href, "?", 1)


def resolve(ref: Column, base: Column) -> Column:
    """Resolve a URL reference against a page URL, as a browser does for ``img.src``.

    Absolute references stay; '//host/x' takes the page scheme, '/x' the page
    origin, '?q' and '#f' the page path, and anything else the page's folder.
    A missing reference gives ''.  White space and control characters around a reference don't count,
    nor do tabs and line breaks inside it."""
    ref = F.btrim(F.translate(ref, "\t\n\r", ""), F.lit("".join(map(chr, range(33)))))
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    no_frag = F.regexp_extract(base, r"^([^#]*)", 1)
    no_query = F.regexp_extract(base, r"^([^?#]*)", 1)
    folder = F.regexp_extract(no_query, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/(?:.*/)?)", 1)
    folder = F.when(folder == "", F.concat(origin, F.lit("/"))).otherwise(folder)
    return (
        F.when(ref.isNull(), F.lit(""))
        .when(ref.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), ref)
        .when(ref.startswith("//"), F.concat(scheme, F.lit(":"), ref))
        .when(ref.startswith("/"), F.concat(origin, without_dots(ref)))
        .when(ref == "", no_frag)
        .when(ref.startswith("?"), F.concat(no_query, ref))
        .when(ref.startswith("#"), F.concat(no_frag, ref))
        .otherwise(F.concat(origin, without_dots(F.concat(F.substr(folder, F.length(origin) + 1), ref))))
    )


def without_dots(path: Column) -> Column:
    """An absolute path with its '.' and '..' segments carried out; a query or fragment stays as it is."""
    plain = F.regexp_extract(path, r"^([^?#]*)", 1)
    rest = F.substr(path, F.length(plain) + 1)
    segments = F.split(F.regexp_replace(plain, r"/(\.{1,2})$", "/$1/"), "/", -1)
    kept = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda done, s: F.when(s == ".", done)
        .when(s == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.array_append(done, s)),
    )
    return F.when(plain.rlike(r"/\.{1,2}(/|$)"), F.concat(F.array_join(kept, "/"), rest)).otherwise(path)


def host(url: Column | str) -> Column:
    return F.lower(F.regexp_extract(_col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1))
