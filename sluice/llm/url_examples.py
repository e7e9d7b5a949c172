"""A small table of invented URLs, wanted and unwanted, to train the classifier of ``url_filter``.

What a site is about shows in its host, so both kinds share their top-level
domains, subdomains and paths.
"""

from __future__ import annotations

from itertools import cycle

UNWANTED = """
casino casinos online-casino poker jackpot slots slot-machine roulette lottery gambling bet bets betting bestbets sports-bets win winner bigwin win-money
pills pill diet-pills meds cheap-meds viagra cialis pharmacy-deal steroids cheap cheap-watches replica fake-bags
adult adults porn sex xxx nude camgirls escorts hot-dates hookup
ads ad-server adserve ads-network banners popunder track tracker tracking clicks click-track counter-pixel
spam spammer spamsite link-farm linkfarm seo-links farm-links backlinks clickbait
free free-money free-gift free-iphone free-coins prizes claim-prize payday-loan quick-loans get-rich crypto-double
warez cracks keygen torrents phishing malware hacked-accounts
""".split()

WANTED = """
library museum school college university institute academy council town village embassy parliament court
weather recipes kitchen bakery garden orchard farmers travel hotels railway harbour airport maps
news times herald gazette journal magazine radio daily review letters stories poems novels essays
science physics chemistry biology history geography maths languages grammar dictionary encyclopedia
music orchestra theatre cinema gallery painting dance football tennis hiking cycling climbing sailing
hospital clinic nurses dentist charity church choir scouts allotments beekeeping knitting woodwork
software docs manual forum wiki notes archive open-data statistics standards engineering
anderson bennett carter dietrich eriksen fontaine garcia hoffmann ibrahim jensen keller lambert moreau nakamura oliveira petersen
quentin roberts schneider thompson ulrich vermeer weber xavier yilmaz zimmermann
""".split()

#: Names without a meaning, as many sites have them, are made of these.
SYLLABLES = "an ar ba del en fo gri hin il ka lor men ner on pra ren sh tar ther tion und ver wen zo".split()


def labelled_urls() -> list[tuple[str, bool]]:
    """URLs and whether each is to be blocked."""
    made = [a + b + c for k, a in enumerate(SYLLABLES) for b, c in ((SYLLABLES[(k * 5 + 3) % 24], SYLLABLES[(k * 7 + j) % 24]) for j in range(6))]
    subdomains, domains = cycle(["", "www.", "m.", "", "blog."]), cycle(["com", "org", "net", "example.com", "example.org", "example.net", "info"])
    paths = cycle(["/", "/en/{}", "/de/{}.html", "/fr/{}/", "/es/{}", "/page/{}", "/index.html", ""])
    rows = []
    for names, blocked in ((UNWANTED, True), (WANTED + made, False)):
        for k, name in enumerate(name for name in names for _ in range(4)):
            rows.append((f"https://{next(subdomains)}{name}.{next(domains)}{next(paths).format(37 * k % 9973)}", blocked))
    return rows
