"""Labelled example pages for the main-text model.

Invented layouts in the forms that sites commonly use.  ``data-main="1"`` marks
an element that is main text with all it holds, ``data-main="0"`` one inside it
that is not.  `labelled_pages` fills each layout with filler words, short and
long, so that the model meets paragraphs, menus and notices of different size.
"""

from __future__ import annotations

import random

WORDS = "market river the of open night stone and letter council in water early to bridge report garden a season".split()

# {s}: a sentence, {p}: a long paragraph, {w}: one word, {l}: a list of links.
LAYOUTS = (
    "<body><nav><ul>{l}</ul></nav><div class='ad'>{s}</div><article data-main='1'><h1>{s}</h1><p>{p}</p><p>{p}</p><p>{s}</p>"
    "</article><footer>&copy; {s}</footer></body>",
    "<body><header><a href='/'>{w}</a><p>{s}</p></header><main data-main='1'><h1>{s}</h1><p>{p}</p><h2>{s}</h2><p>{p}</p>"
    "<ul><li>{s}</li><li>{s}</li></ul></main><aside><h3>{w}</h3><p>{s}</p><ul>{l}</ul></aside><footer><p>{s}</p></footer></body>",
    "<body><div id='header'><ul class='menu'>{l}</ul></div><div id='content' data-main='1'><h2>{s}</h2><p>{p}</p><p>{p}</p>"
    "<blockquote>{p}</blockquote></div><div id='sidebar'><p>{s}</p><ul>{l}</ul></div><div class='footer'>{s}</div></body>",
    "<body><div class='cookie-notice'><p>{s}</p><a href='#'>{w}</a></div><div class='page'><div class='post-content' data-main='1'>"
    "<h1>{s}</h1><p>{p}</p><div class='share'  data-main='0'><ul>{l}</ul></div><p>{p}</p><table><tr><td>{s}</td><td>{w}</td></tr>"
    "</table></div><div class='comments'><h3>{w}</h3><div class='comment'><p>{p}</p></div><div class='comment'><p>{s}</p></div>"
    "<form><label>{w}</label><p>{s}</p></form></div></div><footer>{s}<ul>{l}</ul></footer></body>",
    "<body><nav>{l}</nav><section class='article-body' data-main='1'><h1>{s}</h1><p>{s}</p><p>{p}</p><aside data-main='0'><p>{s}</p>"
    "</aside><p>{p}</p><pre>{p}</pre></section><section class='related'><h2>{w}</h2><ul>{l}</ul></section>"
    "<div class='newsletter'><form><p>{s}</p></form></div><footer>{s}</footer></body>",
    "<body><div class='banner ad'><p>{s}</p></div><article class='entry' data-main='1'><header><h1>{s}</h1></header><p>{p}</p>"
    "<figure><figcaption>{s}</figcaption></figure><p>{p}</p><ol><li>{p}</li><li>{s}</li></ol></article>"
    "<section id='comments'><article class='comment'><p>{p}</p></article></section><div class='footer-links'>{l}</div></body>",
    "<body><table><tr><td class='menu'>{l}</td><td class='text' data-main='1'><h1>{s}</h1><p>{p}</p><p>{p}</p></td></tr></table>"
    "<p class='copyright'>{s}</p></body>",
    "<body><div class='story' data-main='1'><p>{s}</p><p>{p}</p><div class='advert' data-main='0'>{s}</div><p>{p}</p></div>"
    "<div class='promo'><p>{s}</p></div><div class='breadcrumb'>{l}</div></body>",
)


def labelled_pages(per_layout: int = 12, seed: int = 11) -> list[str]:
    """Example pages with their main text marked."""
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(least, most)))

    fillers = {
        "{s}": lambda: words(3, 14) + ".",
        "{p}": lambda: words(20, 90) + ".",
        "{w}": lambda: words(1, 2),
        "{l}": lambda: "".join(f"<li><a href='/{i}'>{words(1, 3)}</a></li>" for i in range(rng.randint(3, 8))),
    }
    pages = []
    for layout in LAYOUTS * per_layout:
        for slot, fill in fillers.items():
            while slot in layout:
                layout = layout.replace(slot, fill(), 1)
        pages.append(layout)
    return pages
