"""Small invented pages whose main text is marked, to learn tag weights from.

Elements with the attribute ``main`` hold the main text; everything else is around it.
"""

LABELLED_PAGES = [
    """<body><nav class="menu"><ul><li><a>Home</a></li><li><a>World news</a></li><li><a>Sport</a></li></ul></nav>
    <div class="ad">Buy new shoes today for half the price</div><article main><h1>River rises</h1>
    <p>The river rose by two metres overnight and reached the old bridge before noon.</p>
    <p>People in the lower town carried sand to the doors of their shops.</p></article>
    <footer>Copyright of this site, all rights reserved</footer></body>""",
    """<body><header class="site-header"><a>Logo</a><form class="search"><label>Search</label></form></header>
    <div class="cookie notice">We use cookies, please accept them</div>
    <div class="content"><div class="post-body entry" main><h2>How bread is made</h2>
    <p>Flour, water and salt rest for a night. The dough is folded three times.</p>
    <ul><li>Bake it hot.</li><li>Let it cool on a rack.</li></ul></div>
    <div class="comments"><div class="comment">Great recipe, thanks for it</div>
    <div class="comment reply">Mine was too dry in the end</div></div></div>
    <aside class="sidebar"><h3>Related</h3><a>Ten best soups</a></aside></body>""",
    """<body><div id="header">City paper of record</div><div id="breadcrumb"><a>News</a><a>Town</a></div>
    <main><article main><header><h1>New school opens</h1></header><p>The school has room for four hundred pupils.</p>
    <blockquote>It is bright and quiet, said a teacher on the first day.</blockquote>
    <table><tr><td>Rooms</td><td>Thirty</td></tr></table></article>
    <section class="related"><a>More schools</a><a>Older stories</a></section></main>
    <div class="newsletter signup"><form><label>Get our letter every day</label><button>Send</button></form></div>
    <div id="footer">Contact and imprint</div></body>""",
    """<body><div class="navigation"><a>Start</a><a>About us</a></div><div class="banner promo sponsored">Save on flights</div>
    <div class="article-text story" main><h1>Night trains return</h1>
    <p>Three lines will run from spring on, with beds and a dining car.</p><p>Tickets go on sale in a month.</p></div>
    <div class="share social"><a>Share this</a><a>Print</a></div><div class="popup modal alert">Subscribe now</div>
    <div class="advert advertisement ads">Cheap hotels near you</div>
    <section id="comments"><ol><li>First to write here</li></ol></section>
    <footer class="site-footer">Terms of use</footer></body>""",
    """<body><div class="top"><a>Start</a></div><div class="entry" main><h1>A bridge for walkers</h1>
    <p>The new bridge is for walkers only and leads to the island park.</p><p>It opens on the first warm weekend.</p></div>
    <div class="outbrain taboola">From around the web: ten tricks for a tidy garden</div>
    <div class="widget">Weather today: sunny with some clouds</div>
    <div id="disqus_thread"><p>I will walk there every day</p></div><div class="responses">What about bicycles then</div></body>""",
]
