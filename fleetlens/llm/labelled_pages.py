"""Small web pages, made up for training, whose main text is marked.

An element with the attribute main holds main text, one with the attribute rest holds none; both hold
for everything inside until another mark. TEXT, LINE and WORD stand for filler of different lengths.
"""

FILLER = {
    "TEXT": [
        "The river rose again during the night, and by morning the lower fields were under water; nobody could say how long it would last.",
        "She kept the letters in a box under the stairs.",
        "Most of the stalls had closed by then, but the baker at the corner still sold what was left, at half the price, to anyone who asked"
        " kindly. On Fridays there was nothing left at all, and people went home with empty bags and good stories.",
        "They measured the wall twice and still cut the boards too short.",
        "Two years later the bridge was opened to traffic.",
    ],
    "LINE": ["It was over by noon.", "Rain.", "A short walk along the old canal", "Nobody came.", "Notes on a late spring"],
    "WORD": ["More", "Home", "About us", "News", "Contact"],
}

PAGES = [
    "<body><header><a href=/>WORD</a></header><nav><ul><li><a href=1>WORD</a><li><a href=2>WORD</a><li><a href=3>WORD</a></ul></nav>"
    "<article main><h1>LINE</h1><p>TEXT TEXT<p>LINE<p>TEXT<p>WORD.<p>TEXT TEXT TEXT</article><footer>&copy; LINE</footer></body>",
    "<body><nav><ul><li><a href=1>WORD</a><li><a href=2>WORD</a></ul></nav><div class=ad>TEXT</div><article main><h1>LINE</h1>"
    "<p><b>TEXT</b></p></article><div class='ad banner'>LINE</div><footer>TEXT</footer></body>",
    "<body><div id=header><a href=/>WORD</a><form class=search><label>WORD</label></form></div><div id=wrapper><div class='post content' main>"
    "<h2>LINE</h2><p>TEXT</p><p>TEXT TEXT</p><blockquote><p>LINE</p></blockquote><ul><li>LINE</li><li>TEXT</li></ul></div>"
    "<div class=sidebar><h3>WORD</h3><ul><li><a href=1>LINE</a></li><li><a href=2>LINE</a></li></ul><p>LINE</p></div></div>"
    "<div id=footer><p>LINE</p><a href=3>WORD</a></div></body>",
    "<body><div class='cookie notice'><p>TEXT</p><button>WORD</button></div><header class=site-header><h1><a href=/>WORD</a></h1></header>"
    "<main main><h1>LINE</h1><p>TEXT</p><h2>WORD</h2><p>TEXT TEXT</p><pre>LINE</pre><table><tr><th>WORD<td>WORD<tr><th>WORD<td>LINE</table></main>"
    "<section class=comments><h3>WORD</h3><div class=comment><p>TEXT</p></div><div class=comment><p>LINE</p></div></section><footer><p>TEXT</p></footer></body>",
    "<body><div class=menu><a href=1>WORD</a> <a href=2>WORD</a> <a href=3>WORD</a></div><div class=story main><h1>LINE</h1><p>TEXT<p>TEXT<p>LINE</div>"
    "<div id=comments><h4>WORD</h4><ol><li><p>TEXT</p></li><li><p>TEXT TEXT</p></li></ol></div><div class=related><a href=4>LINE</a><a href=5>LINE</a></div></body>",
    "<body><aside class=newsletter><p>LINE</p><form><p>TEXT</p><label>WORD</label></form></aside><article main><header><h1>LINE</h1></header><section><h2>LINE</h2>"
    "<p>TEXT</p></section><section><h2>WORD</h2><p>LINE</p><ol><li>LINE</li><li>LINE</li></ol></section><aside class=promo rest><p>LINE</p></aside>"
    "<figure><figcaption>LINE</figcaption></figure><p>TEXT</p></article><aside class=sidebar><p>TEXT</p></aside></body>",
    "<body><div class=alert role=alert>TEXT</div><div role=navigation><a href=1>WORD</a><a href=2>WORD</a></div><div role=main class=text main><p>TEXT TEXT</p>"
    "<p>TEXT</p><p>WORD.</p></div><div role=complementary><p>TEXT</p></div><div role=contentinfo>LINE</div></body>",
    "<body><div class=breadcrumbs><a href=1>WORD</a></div><div class=article-body main><p>TEXT</p><div class=share rest><a href=2>WORD</a><a href=3>WORD</a></div>"
    "<p>TEXT TEXT</p><p>LINE</p></div><div class=sponsored><p>TEXT</p></div><div class=popup><p>LINE</p></div><div class=copyright>LINE</div></body>",
    "<body><div><a href=1>WORD</a><a href=2>WORD</a><a href=3>WORD</a></div><div main><h1>LINE</h1><p>TEXT TEXT</p><p>TEXT</p><p>TEXT TEXT TEXT</p><p>LINE</p></div>"
    "<div><a href=4>LINE</a></div></body>",
    "<body><div class=top-bar><a href=/>WORD</a></div><div class=entry-content main><p>LINE</p><p>TEXT <a href=1>WORD</a> TEXT</p><p>TEXT</p></div>"
    "<div class='comment-list discussion'><p>TEXT</p><p>TEXT TEXT</p></div><aside><h4>WORD</h4><p>LINE</p></aside><div class=widget><p>LINE</p></div></body>",
    "<body><div class='consent gdpr banner'><p>TEXT</p></div><div class=page><div class='main article text' main><h1>LINE</h1><p>TEXT</p><p>TEXT TEXT</p></div>"
    "<div class='replies responses'><div class=reply><p>TEXT</p></div></div><div class='subscribe signup modal'><p>LINE</p></div></div></body>",
    "<body><article main><h1>LINE</h1><p>WORD.<p>LINE<p>WORD.</article><section id=comments class=comments><article class=comment><p>TEXT</p></article>"
    "<article class=comment><p>TEXT TEXT</p></article><form class=reply><p>LINE</p></form></section><footer><ul><li><a href=1>WORD</a></ul><small>LINE</small></footer></body>",
    "<body main><h1>LINE</h1><p>TEXT</p><p>TEXT TEXT</p><ul><li>LINE<li>TEXT</ul></body>",
    "<body main><p>TEXT</p><p>TEXT TEXT</p></body>",
    "<body main><h1>LINE</h1><p>TEXT</p><p>LINE</p><p>TEXT TEXT TEXT</p></body>",
    "<body main><nav rest><a href=1>WORD</a><a href=2>WORD</a></nav><h1>LINE</h1><p>TEXT</p><p>TEXT TEXT</p><footer rest><p>LINE</p></footer></body>",
    "<body main><div><p>TEXT</p><p>TEXT TEXT</p></div></body>",
    "<body main><div>TEXT</div><div>TEXT TEXT</div></body>",
    "<body main><div>LINE</div><div>TEXT</div><div>TEXT</div><div>TEXT TEXT</div></body>",
    "<body main><div><div>TEXT</div><div>TEXT TEXT<br>TEXT</div><div>LINE</div></div></body>",
    "<body><div class=menu><a href=1>WORD</a><a href=2>WORD</a></div><div main><div><h1>LINE</h1><p>TEXT</p><p>TEXT TEXT</p></div></div><footer>LINE</footer></body>",
    "<body main>TEXT TEXT</body>",
    "<body main><nav rest><ul><li><a href=1>WORD</a></ul></nav><p>TEXT</p><p>TEXT TEXT</p><footer rest><p>TEXT</p></footer></body>",
    "<body main><header rest><p>LINE</p></header><h1>LINE</h1><p>TEXT</p><p>TEXT TEXT</p><aside rest><p>TEXT</p></aside><footer rest><p>TEXT TEXT</p></footer></body>",
    "<body main><div class=header rest><a href=1>WORD</a></div><p>TEXT</p><p>LINE</p><div class=sidebar rest><p>TEXT</p></div><div class=footer rest><p>TEXT</p></div></body>",
    "<body main><p>TEXT</p><p>TEXT</p><section class=comments rest><p>TEXT</p></section><footer rest><p>LINE</p><p>TEXT</p></footer></body>",
    "<body main><table><tr><td>TEXT<tr><td>TEXT TEXT</table></body>",
]
