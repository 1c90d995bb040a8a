"""Small labelled pages that train the main-text classifier; all of them are invented.

Each page comes with one label per text block, in order: + for article text,
- for anything else.
"""

_LONG = "The harbour was rebuilt after the flood, and the town moved its market to the new quay where boats arrive each morning. "
_SHORT = "Boats arrive early."

PAGES = [
    (
        f"<nav><ul><li><a href=/>Home</a><li><a href=/n>News and views from all over the coast</a></ul></nav>"
        f"<article><h1>Harbour</h1><p>{_LONG}<p>{_SHORT}<p><a href=/map>Map of the quay</a></article><footer>{_SHORT}</footer>",
        "--++++-",
    ),
    (
        f"<header><h2>Coast Times</h2><p>{_LONG}</p></header><main><h1>Market day</h1><p>{_LONG}</p><div class=ad>{_LONG}</div>"
        f"<p>{_SHORT}</p><section class=comments><p>{_LONG}</p><p>{_SHORT}</p></section></main><aside>{_LONG}</aside>",
        "--++-+---",
    ),
    (
        f"<div id=cookie-notice>{_LONG}</div><div class=content><p>{_LONG}</p><p>{_LONG}</p><p>{_SHORT}</p><p>{_LONG}</p></div>"
        f"<div class=sidebar><p>{_LONG}</p></div><div><a href=/1>Older</a> <a href=/2>Newer</a></div><p>Contact</p>",
        "-++++---",
    ),
    (
        f"<p><a href=/a>Front page</a></p><p><a href=/b>Weather</a></p><p>{_LONG}{_LONG}</p><p>{_SHORT}</p><p>{_LONG}</p>"
        f"<p><a href=/c>Terms of use</a></p><p><a href=/d>{_LONG}</a></p>",
        "--+++--",
    ),
    (
        f"<div><a href=/a>Sign in</a></div><form><p>{_LONG}</p></form><article><p>{_SHORT}</p></article><div class=ad>{_SHORT}</div>",
        "--+-",
    ),
    (
        f"<article><header><h1>Quay</h1></header><p><a href=/x>{_LONG}</a></p><ul><li>Nets<li>Ropes</ul><aside>{_SHORT}</aside></article>",
        "++++-",
    ),
    (f"<p>Menu</p><p>{_LONG}</p><p>{_LONG}</p><p>Imprint</p><p><a href=/i>Imprint</a></p>", "-++--"),
]
