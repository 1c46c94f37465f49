"""Synthetic training data for the block classifier: common page layouts and article templates.

The classifier ignores the words themselves, so a placeholder such as ``{5-40}`` expands to 5 to 40
filler words. Articles and boilerplate use different filler words, which gives each block its label.
"""

import itertools
import random
import re
from collections.abc import Iterator

from rentledger.llm.html_blocks import compute_block_features, parse_text_blocks

_LINKS = "<ul>" + "<li><a href=#>{1-3}</a>" * 4 + "</ul>"
_BAR = " | ".join(["<a href=#>{1-2}</a>"] * 4)
_TEASERS = "<ul>" + "<li><a href=#>{4-12}</a>" * 3 + "</ul>"
_COMMENT = "<div><b>{2-4}</b><p>{3-90}</div>"
_COMMENTS = "<section id=comments><h3>{1-3}</h3>" + _COMMENT * 3 + "</section>"
_FORM = "<form><p>{4-25}<p><label>{1-3}<input></label></form>"

LAYOUTS = (
    f"<header><h1>{{1-4}}</h1><nav>{_LINKS}</nav></header>"
    "<article>@</article><footer>{3-40}</footer>",
    f"<div class=cookie-notice><p>{{15-50}}</div><nav>{_BAR}</nav><main>@{_COMMENTS}</main>"
    f"<aside><h3>{{1-3}}</h3><p>{{20-70}}</p>{_TEASERS}</aside><footer><p>{{5-30}}</footer>",
    f"{_LINKS}<div>{{4-30}}</div><article>@<div class=ad>{{4-40}}</div>{_TEASERS}</article>"
    f"<div><h3>{{1-4}}</h3><p>{{10-80}}<p>{{3-60}}</div>{_FORM}<div>{{3-20}}</div>",
    f"<div id=header>{{2-8}}</div><div class=menu>{_LINKS}</div><div class=post><p>{_BAR}</p>@"
    f"<div class=share>{{1-4}} {_BAR}</div></div><div id=sidebar><p>{{10-60}}</div><p>{{4-25}}",
    f"<div>{_LINKS}</div><div>{{3-14}}</div><div>@</div><div>{_TEASERS}</div><div>{{3-14}}</div>",
    f"<div>{{1-6}}</div><div>{_BAR}</div><div>@</div><div>{_BAR}</div><div>{{3-12}} {_BAR}</div>",
    f"<nav>{_LINKS}</nav><div class=advert>{{4-30}}</div>@{_COMMENTS}<footer>{{3-30}}</footer>",
    "@",
)
ARTICLES = (
    "<h1>{1-14}</h1><p>{20-200}<p>{1-8}<p>{10-120}<p>{1-30}",
    "<h1>{1-14}</h1><p>{1-40}",
    "<h1>{3-12}</h1><p>{1-6}<p>{1-6}<h2>{1-6}</h2><p>{8-60} <a href=#>{1-4}</a> {4-40}<p>{30-90}",
    "<h2>{2-10}</h2><p>{15-80}<ul><li>{1-12}<li>{1-12}<li>{6-20} <a href=#>{1-2}</a></ul><p>{9-70}",
    "<h1>{2-10}</h1><p>{15-90}<blockquote>{5-40}</blockquote><pre>{2-30}</pre>"
    "<table><tr><th>{1-2}<th>{1-2}<tr><td>{1-4}<td>{1-4}</table><p>{5-12} <a href=#>{2-5}</a>",
    "<h1>{2-10}</h1><div>{25-150}</div><div>{20-90} <a href=#>{1-5}</a></div><div>{20-120}</div>",
)


def generate_sample_blocks(variants: int = 4) -> Iterator[tuple[list[float], bool]]:
    """Yield ``(features, is_content)`` for each block of every layout and article combination."""
    rng = random.Random(0)

    def render(template: str, filler: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            return " ".join([filler] * rng.randint(int(match[1]), int(match[2])))

        return re.sub(r"\{(\d+)-(\d+)\}", expand_placeholder, template)

    for layout, article, _ in itertools.product(LAYOUTS, ARTICLES, range(variants)):
        blocks = parse_text_blocks(
            render(layout, "other").replace("@", render(article, "story"))
        )
        yield from zip(
            compute_block_features(blocks).tolist(), ("story" in b.text for b in blocks)
        )
