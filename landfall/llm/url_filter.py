"""Judge URLs by pattern rules, running each pattern only where it can match.

A rule is a regular expression with the literal tokens that every URL it matches must hold. Rules are
indexed by their rarest token, as counted over the URLs at hand. A URL's own tokens fetch its
candidate rules; only their patterns run. The longest matching rule decides.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.tables import broadcast_measured, read_table, written
from landfall.llm.text import ascii_lower

# Verdicts for a host and all its subdomains, for paths that begin as given.
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Words and phrases that mark a page as unwanted, as whole tokens anywhere in the host or path.
# Words that are as common in harmless addresses stand only in phrases.
UNWANTED_WORDS = tuple(term.strip() for terms in (
    # gambling
    """casino, casinos, gambling, gamble, gambler, betting, bets, sportsbet, sportsbook, sportsbooks, bookmaker, bookmakers, bookies,
    poker, pokerstars, videopoker, roulette, blackjack, baccarat, craps, slots, slotmachine, slotmachines, pokies, jackpot, jackpots,
    freespins, bet now, bet online, online bet, sports bet, free bet, free spins, slot machine, slot machines, online slot, online bingo,
    online lottery, lottery winner, scratch cards""",
    # adult
    """porn, porno, pornos, pornography, pornographic, pornstar, pornstars, xxx, hentai, nsfw, milf, milfs, camgirl, camgirls, sexcam,
    sexcams, livesex, sexchat, sextoys, sexshop, fetish, blowjob, blowjobs, bdsm, erotic, erotica, erotik, escorts, hookup, hookups,
    upskirt, stripper, strippers, striptease, nudes, adult video, adult videos, adult chat, adult dating, adult toys, sex cam, sex cams,
    sex chat, sex video, sex videos, sex tape, sex toys, free sex, live sex, escort service, nude pics, nude girls, hot girls""",
    # pharmacy
    """viagra, cialis, levitra, kamagra, sildenafil, tadalafil, vardenafil, phentermine, tramadol, xanax, valium, ambien, modafinil,
    oxycontin, vicodin, adderall, pills, steroids, dietpills, onlinepharmacy, online pharmacy, pharmacy online, cheap pharmacy,
    canadian pharmacy, discount pharmacy, cheap meds, cheap drugs, cheap medication, buy meds, buy drugs, buy pill, diet pill,
    without prescription, no prescription, weight loss pill, male enhancement, penis enlargement""",
    # spam, fraud and pirated copies
    """spam, spammer, spammers, spammy, spamming, clickbait, backlinks, linkfarm, scam, scams, warez, keygen, keygens, torrent, torrents,
    link farm, link farms, buy links, buy backlinks, buy followers, buy likes, free followers, get rich, easy money, fast money,
    free money, make money fast, make money online, earn money online, payday loan, payday loans, fast cash, free gift card,
    free iphone, replica watches, replica handbags, fake watches, serial crack, crack download""",
    # advertising
    """ads, advert, adverts, advertisement, advertisements, adserver, adservers, adserv, adclick, adclicks, adbanner, adbanners, adsense,
    adwords, popunder, popunders, popads, sponsored, affiliate, affiliates, clickads, ad server, ad click, ad banner, banner ad,
    pop under, click here, special offer, limited offer""",
) for term in terms.split(","))
DEFAULT_VERDICT = "allow"
# Tokens are runs of ASCII letters and digits or of other non-ASCII characters.
# Escaped ASCII marks such as %20 break tokens like the marks themselves.
_TOKEN_BREAKS = r"(?:%(?:[0-2][0-9A-Fa-f]|3[A-Fa-f]|[46]0|[57][B-Fb-f])|[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])+"
_RULE_SCHEMA = "rule string, verdict string, pattern string, rank int, tokens array<string>"


def site_rule(verdict: str, host: str, path: str = "/") -> tuple:
    """A rule for ``host`` and its subdomains; ``path`` is a prefix. Only tokens that end inside the
    prefix are sure to be whole in the URL."""
    literal = f"{host}{path}"
    whole = re.split(_TOKEN_BREAKS, literal)[:-1] if re.search(r"[^\W_]$", literal) else re.split(_TOKEN_BREAKS, literal)
    return literal, verdict, rf"^(?:[^/]*\.)?\Q{literal}\E", 1 << 20 | len(literal), [token.lower() for token in whole if token and token.isascii()]


def word_rule(verdict: str, word: str) -> tuple:
    """A rule for one token anywhere, or several in a row, in any case. It yields to every site rule
    and is not named in the result."""
    tokens = word.lower().split()
    return None, verdict, rf"(?:^|{_TOKEN_BREAKS})(?i:{_TOKEN_BREAKS.join(tokens)})(?:$|{_TOKEN_BREAKS})", len(word), tokens


def rule_table(spark: SparkSession, site_rules: tuple = SITE_RULES, words: tuple = UNWANTED_WORDS) -> DataFrame:
    return spark.createDataFrame([*(site_rule(*rule) for rule in site_rules), *(word_rule("block", word) for word in words)], _RULE_SCHEMA)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null where no site rule matches) and ``verdict`` to every row.

    They replace given columns of the same name; all others are kept. Null URLs and those without a
    host get the default verdict. Equal URLs are judged once. Without rules every URL gets the default.
    """
    host, path = url_parts(F.col("url"))
    urls = written(pages.select("url").where("url is not null").distinct().select("url", F.concat(host, path).alias("site")), "urls")
    tokens = urls.select("url", "site", F.explode(F.array_distinct(F.split(ascii_lower(F.col("site")), _TOKEN_BREAKS))).alias("token"))
    wanted = rules.select("rule", "verdict", "pattern", "rank", F.explode_outer("tokens").alias("token"))
    known = broadcast_measured(written(wanted.select("token").distinct(), "rule-tokens"))
    counts = tokens.join(known, "token").groupBy("token").agg(F.count("*").alias("urls"))
    # A rule without tokens is a candidate everywhere: every URL holds the empty token.
    index = written(wanted.join(counts, "token", "left").groupBy("pattern", "verdict", "rank").agg(
        F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), F.coalesce("token", F.lit("")).alias("token"), "rule")).alias("rarest"))
        .select("pattern", "verdict", "rank", "rarest.rule", "rarest.token"), "url-rules")
    everywhere = urls.select("url", "site", F.lit("").alias("token"))
    candidates = tokens.where("token <> ''").unionByName(everywhere).join(broadcast_measured(index), "token")
    best = (candidates.where(F.expr("site rlike pattern")).groupBy("url")
            .agg(F.max(F.struct("rank", "rule", F.col("verdict").alias("found"))).alias("_best")))
    judged = pages.withColumns({"host": host, "path": path}).join(best.withColumnRenamed("url", "_url"), F.col("url") == F.col("_url"), "left")
    return judged.withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.found", F.lit(default))}).drop("_best", "_url")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page of the snapshot: its host and path, the rule that decides, and the verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
