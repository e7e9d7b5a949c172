"""Invented lines with marked personal data, to train the random field of ``personal_data``.

``[[kind|text]]`` marks a span.  The lines show notations that the fixed
patterns miss, next to numbers that are no personal data.
"""

from __future__ import annotations

import re

LINES = """
write to [[email|ann.lee (at) example.org]] for the list
write to [[email|bob (at) mail.example.com]] today
you reach me under [[email|jo [at] example [dot] net]] at any time
contact: [[email|carla.diaz[at]example.com]]
mail [[email|tom at example dot com]] or come over
mail [[email|eva.berg at post dot example dot org]] , please
her address is [[email|li.wei (at) example (dot) com]] .
[[email|sam_99 (at) example.net]] knows more
ask [[email|n.roy {at} example {dot} org]] about it
send it to [[email|info at example dot net]] soon
le mien est [[email|luc.petit (at) exemple.fr]] et voila
schreib an [[email|uwe (at) beispiel.de]] wegen der karte
escribe a [[email|ana.gil [at] ejemplo [dot] es]] hoy
or [[email|max at example.com]] if you like
he was at home and the dot was red
we met at noon at the old mill
they live at 12 high street at the corner
look at line 14 at the end
the red dot on page 7 is wrong
put a dot after it and then go on
call me on [[phone|(743) 555-3824]] tonight
call [[phone|743-555-3824]] and ask for ann
the office is at [[phone|743.555.3824]] until five
my number is [[phone|7435553824]] by the way
phone [[phone|1-800-555-0199]] for help
phone: [[phone|0471 555 0199]]
ring [[phone|020 7946 0018]] before noon
tel. [[phone|030/5550 1234]] oder per post
tel [[phone|089 - 555 01 23]] bis 17 uhr
reach us under [[phone|0049 30 5550 1234]] or by letter
fax [[phone|(030) 5550-1234]] geht auch
mobile [[phone|07700 900123]] is best
appelez le [[phone|01 55 50 12 34]] le matin
appelez [[phone|06.55.50.12.34]] ou venez
llame al [[phone|915 550 123]] por la tarde
llame al [[phone|91 555 01 23]] hoy
of the [[phone|(212) 555-0147]] with the and
and then [[phone|212-555-0147]] of in the
and so [[phone|001 (212) 555-0147]] it was
paid with card [[card|4111.1111.1111.1111]] last week
the card was [[card|5500/0000/0000/0004]] and no other
card [[card|4111_1111_1111_1111]] is blocked
of the [[card|4012.8888.8888.1881]] and in
visa [[card|4111 - 1111 - 1111 - 1111]] expired
card no [[card|3782.822463.10005]] was lost
the server at [[ip|192 . 168 . 10 . 24]] is down
ping [[ip|10[.]20[.]30[.]40]] once more
host [[ip|172(.)16(.)254(.)1]] answered
log of [[ip|203[.]0[.]113[.]77]] from monday
ip [[ip|198-51-100-23]] was blocked
from host [[ip|203-0-113-9]] came nothing
copyright 1998-2004 by the authors
in 2019 there were 1200 of them
on 2021-03-14 at 10:45 it rained
on 14.03.2021 at 10.45 it rained
the 3. of may and the 4. of june
page 12 of 340
pages 117-123 and 200-210 are missing
order 20210314-0042 was sent
invoice no 100200300 is open
total 1,234.50 or 99.90 each
it costs 1.299,00 in all
version 2.4.1 and 10.0.17134 came later
see section 3.2.1.4 of the text
room 101 on floor 3
the key is 9f86d081884c7d659a2feaa0c55ad015
token = "1eb9c654e721b4f812088970e66a6345cee33dd6"
token = "4d44c79e8bf7c55759c4958dd60ed83d2ef8cd4e" !!
secret "04dbebab91ab85687d33eeaaf9ac699e1188f962" of the
id 7 8 9 10 11 12 13
1. the first 2. the second 3. the third
4.0. of the and 3. in
3 | 14 | 15 | 92 | 65 | 35
a 1:0 win and a 3:2 loss
[[card|4242424242424242]] and the of in
of the [[card|4000123412341234]] !! and
the [[phone|+1 (608) 555-2280]] [[card|4111111111111111]] of the
and [[phone|+1 (608) 555-2280]] [[card|378282246310005]] in
reeor [[phone|+1 (608) 555-2280]] [[ip|37.92.178.161]] of the
her mail is [[email|ann.b.52 (at) mail1.example.com]] and
of [[email|ro.46 at mail8 dot example dot com]] and in
by [[email|jo.77 at mail dot example dot org]] .
about 60 % of 5000 people
isbn 978-3-16-148410-0 is sold out
at 5 and at 6 and at 7
2 x 4 x 8 = 64
+1 point for the team and -3 for us
""".strip().splitlines()

_MARKED = re.compile(r"\[\[(\w+)\|(.*?)\]\](?!\])")


def labelled_lines() -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Each line without its marks, and the kind, start and end of its spans."""
    out = []
    for line in LINES:
        text, spans, done = "", [], 0
        for m in _MARKED.finditer(line):
            text += line[done : m.start()]
            spans.append((m[1], len(text), len(text) + len(m[2])))
            text, done = text + m[2], m.end()
        out.append((text + line[done:], spans))
    return out
