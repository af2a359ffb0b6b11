"""Synthetic training data for the default block classifier, built from common page layouts with placeholder words.

In a layout template, ``{+5-40}`` expands to 5 to 40 words of main text and ``{-1-3}`` to 1 to 3 words of boilerplate.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

from wickline.llm.html_blocks import extract_text_blocks

_MAIN_WORD, _OTHER_WORD = "main", "else"
_PAGES_PER_LAYOUT = 40

_LINKS = "<ul>" + "<li><a href=x>{-1-3}</a></li>" * 4 + "</ul>"
_TEASERS = "<ul>" + "<li><a href=x>{-4-12}</a></li>" * 3 + "</ul>"
_COMMENTS = (
    "<h3>{-1-2}</h3>"
    + "<div><p><a href=x>{-1-2}</a> {-1-4}</p><p>{-3-120}</p></div>" * 2
)

# Article body templates and their sampling weights.
_BODY_BLOCKS = {
    "<p>{+20-200}</p>": 8,
    "<p>{+1-19}</p>": 4,
    "<p>{+3-40} <a href=x>{+1-8}</a> {+0-40}</p>": 3,
    "<p>{+8-60}</p><p>{+0-3} <a href=x>{+1-9}</a></p><p>{+8-60}</p>": 1,
    "<h2>{+1-9}</h2><p>{+15-120}</p>": 2,
    "<ul><li>{+1-14}</li><li>{+1-14}</li><li>{+1-14}</li></ul>": 1,
    "<blockquote>{+5-50}</blockquote>": 1,
    "<table><tr><td>{+1-3}<td>{+1-3}<tr><td>{+1-3}<td>{+1-3}</table>": 0.5,
}

_LAYOUTS = (
    # Semantic elements throughout.
    f"<header><h1>{{-1-4}}</h1><nav>{_LINKS}</nav></header><main><article><header><h1>{{+2-14}}</h1><p>{{-2-8}}</p>"
    f"</header>BODY<aside>{{-5-60}}</aside>BODY<footer>{{-3-20}}</footer></article><section>{_COMMENTS}</section>"
    f"</main><aside><h2>{{-1-3}}</h2>{_TEASERS}<p>{{-10-90}}</p></aside><footer>{{-4-50}}</footer>",
    # An article surrounded by notices and adverts with no markup hints.
    f"<div>{{-8-60}}</div>{_LINKS}<div>{{-3-30}}</div><article><h1>{{+1-14}}</h1>BODY</article><div>{{-4-80}}</div>",
    # An article with adverts, links, a form and comments inside it.
    "<article><h1><a href=x>{+2-14}</a></h1>BODY<div class=ad>{-3-40}</div>BODY"
    f"{_TEASERS}<form><p>{{-4-25}}</p></form><div id=comments>{_COMMENTS}</div></article>",
    # Div elements with only class and id hints.
    f"<div class=cookie>{{-15-60}} <a href=x>{{-1-3}}</a></div><div class=menu>{_LINKS}</div><div>{{-2-25}}</div>"
    f"<div id=content><h1>{{+2-14}}</h1>BODY<div class=share>{_LINKS}</div></div><div class=comments>{_COMMENTS}</div>"
    "<div class=sidebar><h3>{-1-3}</h3><p>{-10-80}</p></div><div id=footer>{-4-30}</div>",
    # Markup hints on the surrounding boilerplate, but none on the article.
    f"<nav>{_LINKS}</nav><div class=banner>{{-3-30}}</div><h1>{{+2-14}}</h1>BODY<footer>{{-4-40}}</footer>",
    # No markup hints, so classification relies on word counts and link densities.
    f"<div>{{-1-4}}</div>{_LINKS}<h1>{{+2-14}}</h1><p>{{+20-150}}</p>BODY<p>{{+20-150}}</p><h3>{{-1-3}}</h3>{_TEASERS}"
    "<div><a href=x>{-1-2}</a> <a href=x>{-1-3}</a> {-0-2}</div><div>{-3-12}</div>",
    f"<table><tr><td>{_LINKS}{{-2-10}}{_LINKS}<td><h2>{{+2-10}}</h2>BODY<p>{{+20-90}}</p><td>{_TEASERS}</table>"
    "{-3-12}",
    # Main text only.
    "BODY",
)


def generate_labelled_blocks() -> Iterator[tuple]:
    """Yield ``(*features, is_main)`` for each block of a few hundred synthetic pages. The output is deterministic."""
    rng = random.Random(0)

    def sample_body(_: re.Match) -> str:
        return "".join(
            rng.choices(
                list(_BODY_BLOCKS), list(_BODY_BLOCKS.values()), k=rng.randint(1, 4)
            )
        )

    def expand_placeholder(match: re.Match) -> str:
        return " ".join(
            [_MAIN_WORD if match[1] == "+" else _OTHER_WORD]
            * rng.randint(int(match[2]), int(match[3]))
        )

    for layout in _LAYOUTS * _PAGES_PER_LAYOUT:
        page = re.sub(
            r"\{([+-])(\d+)-(\d+)\}",
            expand_placeholder,
            re.sub("BODY", sample_body, layout),
        )
        yield from (
            (*features, text.startswith(_MAIN_WORD))
            for text, *features in extract_text_blocks(page)
        )
