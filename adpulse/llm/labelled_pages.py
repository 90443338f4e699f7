"""Labelled pages that the content model is trained on.

The pages are made up. ``data-main`` marks elements that hold the main text, and
``data-other`` marks what lies within them but does not belong to it. On the body, ``data-main``
says that text with no box of its own belongs to the main text.
"""

_LONG = (
    "The river had risen during the night, and by morning the lower fields were under water. Farmers moved their "
    "animals to the hills and waited for the rain to stop. Nobody could remember a spring like this one, and the "
    "old bridge was closed until engineers had looked at its piers."
)
_SHORT = "Work on the bridge begins next week."
_PLAIN = "These are notes on a walk along the coast. I wrote them down in the evening, before I forgot the names of the bays."
_NOTES = "We left early and met nobody until noon. Later there were a few anglers, and a dog that followed us home."
_MENU = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("home", "news", "sport", "culture", "contact", "about"))
_BODY = f"<h1>High water in the valley</h1><p>{_LONG}</p><p>{_SHORT}</p><p><b>{_LONG}</b><br>{_SHORT}</p>"

PAGES = (
    # An article between a menu, an advert and a footer.
    f'<body><nav><ul>{_MENU}</ul></nav><div class="ad">Buy new boots today.</div><article data-main>{_BODY}</article>'
    f"<footer>&copy; Valley News. {_SHORT}</footer></body>",
    f'<body><header class="site-header"><h1>Valley News</h1><ul class="menu">{_MENU}</ul></header><main data-main>{_BODY}'
    f"<ul><li>{_LONG}</li><li>{_SHORT}</li></ul></main><aside><h2>Most read</h2><ul>{_MENU}</ul><p>{_LONG}</p></aside>"
    f'<footer><p>All rights reserved. {_LONG}</p></footer></body>',
    # Boxes that are told apart by their names only.
    f'<body><div id="header"><p>{_SHORT}</p></div><div class="navigation"><a href="/a">One</a> <a href="/b">Two</a></div>'
    f'<div id="content" class="post entry" data-main><h2>Bridge closed</h2><p>{_LONG}</p><blockquote>{_SHORT}</blockquote></div>'
    f'<div class="sidebar widget"><h3>Weather</h3><p>{_LONG}</p></div><div id="footer"><p>{_LONG}</p></div></body>',
    # Matter within the article that does not belong to it.
    f'<body><nav>{_MENU}</nav><article data-main><header class="entry-header"><h1>Rain again</h1></header><p>{_LONG}</p>'
    f'<div class="ad advert sponsored" data-other><p>{_LONG}</p></div><p>{_SHORT}</p><aside class="related" data-other><h3>Related</h3>'
    f'<p>{_SHORT}</p></aside><p>{_LONG}</p><div class="share social" data-other><a href="/s">Share</a></div></article></body>',
    f'<body><article data-main><h1>Floods</h1><p>{_LONG}</p><section id="comments" class="comments comment-list" data-other><h2>Comments</h2>'
    f'<div class="comment"><p>{_LONG}</p></div><div class="comment reply"><p>{_SHORT}</p></div><form class="comment-form"><label>Name</label>'
    f"<p>{_SHORT}</p><button>Send</button></form></section></article></body>",
    f'<body><div class="cookie cookie-notice notice banner consent"><p>{_LONG}</p><button>Accept</button></div><div class="content" data-main>{_BODY}'
    f'<table><tr><th>Day</th><td>Rain</td></tr><tr><td>{_SHORT}</td><td>{_LONG}</td></tr></table><pre>{_SHORT}</pre></div>'
    f'<form class="newsletter subscribe signup"><p>{_LONG}</p><button>Subscribe</button></form></body>',
    # Comments, notices and forms beside the article.
    f'<body><div role="banner"><p>{_SHORT}</p></div><div role="main" data-main><section><h2>Repairs</h2><p>{_LONG}</p></section><section>'
    f'<h3>Costs</h3><p>{_SHORT}</p><dl><dt>Steel</dt><dd>{_SHORT}</dd></dl></section></div><div class="comments responses discussion"><ol><li><p>{_LONG}</p></li>'
    f'<li><p>{_SHORT}</p></li></ol></div><div class="popup modal alert notice"><p>{_LONG}</p></div></body>',
    f'<body><div class="breadcrumbs breadcrumb"><a href="/">Home</a></div><article class="article story" data-main><h1>Dry days</h1><div class="article-body text"><p>{_SHORT}</p>'
    f'<p>{_LONG} <a href="/x">{_SHORT}</a> {_LONG}</p><figure><figcaption>{_SHORT}</figcaption></figure></div></article><aside class="promo banner"><p>{_LONG}</p></aside>'
    f'<div class="disclaimer notice"><p>{_LONG}</p></div><form><p>{_SHORT}</p></form></body>',
    f'<body><article data-main><h1>Short news</h1><p>{_SHORT}</p><nav class="pagination" data-other><a href="/2">Next</a></nav><footer data-other><p>{_SHORT}</p></footer>'
    f'<form data-other><p>{_LONG}</p></form><div class="notice" data-other><p>{_LONG}</p></div></article><div class="adbox ads"><p>{_LONG}</p></div></body>',
    # Text without any box of its own.
    f'<body><div class="menu"><ul>{_MENU}</ul></div><div data-main><p>{_LONG}</p><p>{_LONG}</p><p>{_SHORT}</p></div><div class="copyright footer"><p>{_SHORT}</p></div></body>',
    # Pages that are hardly more than their text.
    f"<body data-main><h1>A walk</h1><p>{_PLAIN}</p><p>{_NOTES}</p><p>{_PLAIN} {_NOTES}</p></body>",
    f"<body data-main><p>{_PLAIN}</p></body>",
    f"<body data-main>{_NOTES}</body>",
    f"<body data-main><div>{_NOTES}</div></body>",
    f"<body data-main><div>{_PLAIN}</div><div>{_NOTES}</div></body>",
    f"<body data-main><div><p>{_NOTES}</p><p>{_PLAIN}</p></div></body>",
    f'<body data-main><ul class="menu" data-other>{_MENU}</ul><h2>A walk</h2><p>{_PLAIN}</p><p>{_NOTES}</p><div class="footer" data-other><p>{_NOTES}</p></div></body>',
    f"<body data-main><nav data-other>{_MENU}</nav><h1>A walk</h1><p>{_PLAIN}</p><footer data-other>&copy; Coast News. {_PLAIN}</footer></body>",
    f"<body data-main><header data-other><p>{_PLAIN}</p></header><p>{_NOTES}</p><aside data-other><p>{_PLAIN}</p></aside><footer data-other><p>{_NOTES}</p></footer></body>",
    f"<body data-main><p>{_NOTES}</p><form data-other><p>{_SHORT}</p></form><footer data-other>{_SHORT}</footer></body>",
    f'<body data-main><div class="ad" data-other>{_SHORT}</div><p>{_NOTES}</p><p>{_PLAIN}</p><div class="comments" data-other><p>{_PLAIN}</p></div></body>',
    f'<body data-main><div class="cookie notice" data-other>{_PLAIN}</div><div class="ad" data-other>{_PLAIN}</div><p>{_PLAIN}</p><div class="sidebar" data-other>{_NOTES}</div></body>',
    f'<body><nav>{_MENU}</nav><div class="ad">{_NOTES}</div><article data-main><h1>A walk</h1><p>{_SHORT}</p></article><footer>{_PLAIN}</footer></body>',
    # Links within the text.
    f'<body><nav>{_MENU}</nav><article data-main><h2><a href="#a">A walk</a></h2><p>{_PLAIN} <a href="/x">More</a></p><p>See <a href="/b">the map</a> and <a href="/c">the tides</a>.</p>'
    f'<p><a href="/d">The whole report</a></p><p>{_NOTES}</p></article></body>',
    f'<body data-main><p>{_PLAIN} <a href="/x">More</a></p><p>{_NOTES} See <a href="/b">the map</a>.</p></body>',
    # Boxes of every other kind with text as long as the article's.
    f'<body><div class="top menu"><ul>{_MENU}</ul></div><article data-main><h1>A walk</h1><p>{_NOTES}</p><div class="advert" data-other><p>{_PLAIN}</p></div><p>{_PLAIN}</p></article>'
    f'<aside class="sidebar"><p>{_NOTES}</p></aside><section class="comments"><div class="comment"><p>{_PLAIN}</p></div></section><form><p>{_PLAIN}</p></form><footer>{_SHORT}</footer></body>',
    f'<body data-main><h1>A walk</h1><p>{_NOTES}</p><div class="advert" data-other><p>{_PLAIN}</p></div><p>{_PLAIN}</p><aside class="sidebar" data-other><p>{_NOTES}</p></aside>'
    f'<section class="comments" data-other><div class="comment"><p>{_PLAIN}</p></div></section><form data-other><p>{_PLAIN}</p></form></body>',
    # Lists of short items in an article.
    f"<body><nav>{_MENU}</nav><article data-main><h1>A walk</h1><p>{_PLAIN}</p><ul><li>a map</li><li>warm socks</li><li>bread</li></ul><p>{_NOTES}</p>"
    f"<ol><li>Bay one</li><li>Bay two</li></ol></article><footer>{_SHORT}</footer></body>",
)
