"""Handwritten pages in the style of common site generators, held out from both training and parameter tuning.

Each block of main text is enclosed in ⟦ and ⟧.
"""

import html
import re

_ANNOTATED_PAGES = [
    """<div id="page" class="site"><header id="masthead" class="site-header"><p class="site-title"><a href="/">Field
    Notes</a></p><nav class="main-navigation"><ul><li><a href="/">Home</a><li><a href="/a">About</a></ul></nav></header>
    <div id="content" class="site-content"><main id="main"><article id="post-12" class="post-12 post tag-cookies
    hentry"> <header class="entry-header"><h1 class="entry-title">⟦Baking on a cold morning⟧</h1></header> <div
    class="entry-content"><p>⟦The dough rests overnight, so that the flour can take up all of the butter.⟧</p> <h2
    class="wp-block-heading" id="cookie-dough">⟦Cookie dough⟧</h2><ul class="wp-block-list"><li>⟦200 g flour⟧ <li>⟦A
    pinch of salt⟧</ul><p>⟦Bake for twelve minutes, and let the tray cool by an open window.⟧</p></div></article> <div
    id="comments" class="comments-area"><h2 class="comments-title">2 thoughts</h2><ol class="comment-list"> <li
    class="comment even"><article class="comment-body"><footer class="comment-meta"><b>Pat</b></footer> <div
    class="comment-content"><p>Made these twice already, and they were gone within the hour.</p></div></article>
    </ol></div></main><aside id="secondary"><h2>Archives</h2><ul><li><a href="/m">May</a></ul></aside></div> <footer
    id="colophon">Proudly made by hand.</footer></div>""",
    """<div class="wy-grid"><nav class="wy-side"><ul><li><a href="i">Install</a><li><a href="u">Usage</a></ul></nav>
    <div class="document" role="main"><section id="searching"><h1>⟦Searching⟧</h1><p>⟦The index answers a query in two
    steps, which this page describes in turn.⟧</p><section id="search-syntax"><h2>⟦Search syntax⟧</h2><p>⟦Put a phrase
    in quotes, or call <code class="literal"><span class="pre">find()</span></code> with a list of words.⟧</p> <div
    class="highlight"><pre>⟦<span class="c1"># all of them</span> <span class="n">find</span>(words)⟧</pre></div>
    </section><section id="related-settings"><h2>⟦Related settings⟧</h2><p>⟦Two settings change how ties are broken.⟧
    </p></section></section></div><footer><p>&copy; 2020, The Authors.</p></footer></div>""",
    """<div class="kopf"><ul><li><a href="/">Start</a><li><a href="/p">Politik</a><li><a href="/s">Sport</a></ul></div>
    <div class="inhalt"><h1>⟦Neue Brücke eröffnet⟧</h1><p>⟦Nach drei Jahren Bauzeit ist die Brücke über den Kanal seit
    Montag für Fußgänger und Radfahrer frei.⟧</p><p>⟦Die Kosten blieben, anders als befürchtet, im geplanten Rahmen.⟧
    </p></div><div class="leserbriefe"><div class="brief"><b>Anna</b><p>Endlich, das wurde aber auch Zeit.</p></div>
    <div class="brief"><b>Jens</b><p>Und wo bleibt die Beleuchtung für den Winter?</p></div></div> <div class="fuss"><a
    href="/i">Impressum</a> <a href="/d">Datenschutz</a></div>""",
    """<header><a href="/">The Daily Ledger</a></header><div class="gdpr-consent-wall"><p>We value your privacy, and
    would like to store a few things.</p><button>Agree</button></div><main><article><h1>⟦Rates hold steady⟧</h1> <p
    class="standfirst">⟦The bank surprised nobody on Thursday.⟧</p><div class="share-buttons"><a href="f">Share</a> <a
    href="m">Mail</a></div><p>⟦Its board voted seven to two, citing slower growth in wages &amp; rents.⟧</p> <div
    class="ad-container ad--mid"><span>Advertisement</span></div><blockquote><p>⟦We can afford to wait.⟧</p>
    </blockquote><p>⟦The next meeting is in March.⟧</p></article><section class="more-stories"><h2>Read next</h2><ul>
    <li><a href="1">Markets open lower after a long weekend</a><li><a href="2">What a pause means for savers</a></ul>
    </section></main><footer><ul><li><a href="t">Terms</a></ul></footer>""",
    """<table><tr><td><a href="/">Home</a><br><a href="/l">Links</a><br><a href="/g">Guest book</a></td><td> <h1>⟦My
    model railway⟧</h1><p>⟦I began the layout in 1998, in a corner of the attic, and it has not stopped growing
    since.⟧<p>⟦The newest part is a harbor with a working crane, built from brass and old clock
    parts.⟧</td></tr></table> <div id="footer">Last updated in June.</div>""",
    """<div id="root"><div class="css-1x9f"><nav class="css-a81"><a href="/">Blog</a><a href="/p">Pricing</a></nav>
    <main class="css-77k"><article class="mx-auto max-w-2xl"><h1 class="text-4xl font-bold">⟦Why we moved our
    queue⟧</h1> <p class="mt-4 leading-7">⟦For two years a single table did the job, and then one night it did not.⟧</p>
    <h2 class="mt-8 text-2xl">⟦What broke⟧</h2><p class="mt-4 leading-7">⟦Locks piled up behind one slow consumer; see
    <a class="underline" href="/r">the incident report</a> for the timeline.⟧</p></article> <form class="css-0p"><h3>Get
    the next post</h3><input></form></main><footer class="css-z">© Example</footer></div>""",
    """<nav><a href="/">Wiki</a></nav><main id="content"><h1 id="firstHeading">⟦Tidal mill⟧</h1><div id="bodyContent">
    <p>⟦A <b>tidal mill</b> is a <a href="/w">water mill</a> driven by the rise and fall of the <a href="/t">tide</a>.⟧
    </p><h2><span class="headline" id="Social_history">⟦Social history⟧</span></h2><p>⟦Millers kept hours that shifted
    daily, which set them apart from their neighbors.⟧</p><table class="wikitable"><tr><th>⟦Site⟧<th>⟦Built⟧<tr>
    <td>⟦North creek⟧<td>⟦1170⟧</table></div></main><div id="panel" role="navigation"><ul><li><a href="/r">Random</a>
    <li><a href="/h">Help</a></ul></div><footer>Text is available under a free license.</footer>""",
    """<header><h1>Le Carnet</h1></header><div class="colonne"><article><h2>⟦Une semaine sans voiture⟧</h2><p>⟦Le
    premier jour fut le plus long, le dernier presque trop court.⟧</p><p>⟦Je recommencerai au printemps, avec de
    meilleurs pneus.⟧</p></article><section class="commentaires"><h3>Réactions</h3><p>Bravo, cela donne envie d'essayer
    à mon tour.</p></section></div><div class="publicite">Vélos à prix doux, cette semaine seulement.</div>""",
    """<nav><a href="/">Home</a> <a href="/n">News</a></nav><article><h1>⟦Council backs the night bus⟧</h1><p>⟦The
    service will run hourly from April, after a petition that drew nine thousand names.⟧</p><p>⟦<a href="/pdf">Read the
    full timetable here.</a>⟧</p><aside class="pullquote">Nine thousand names</aside><p>⟦Fares stay as they are.⟧</p>
    <section><h2>Your views</h2><article><header>Sam, <time>2 May</time></header><p>About time, I work until one.</p>
    </article><article><header>Lee, <time>3 May</time></header><p>Who pays for
    this?</p></article></section></article>""",
    """<div class="navbar"><a href="/">Shop</a> <a href="/c">Cart</a></div><div class="container"><div class="row"> <div
    class="col-md-8"><ol class="breadcrumb"><li><a href="/">Help</a><li>Returns</ol><h1>⟦Returning an order⟧</h1> <p
    class="lead">⟦You have thirty days, counted from delivery.⟧</p><ol><li>⟦Print the label from your account.⟧
    <li>⟦Hand the parcel in at any post office.⟧</ol><dl><dt>⟦Is it free?⟧<dd>⟦Yes, within the country.⟧</dl></div> <div
    class="col-md-4"><h4>Other topics</h4><ul><li><a href="/s">Shipping</a><li><a href="/p">Payment</a></ul></div>
    </div></div><div class="modal fade"><p>Wait! Take ten percent off your first order.</p></div>""",
    """<header><nav><a href="/">Trail Log</a></nav></header><article class="post"><h1>⟦Three days on the ridge⟧</h1>
    <figure><img src="a.jpg"><figcaption>⟦The hut at dawn.⟧</figcaption></figure><p>⟦We left before five, to be over the
    pass ahead of the weather.⟧<span class="sponsored-link"> <a href="/b">Boots from 49!</a></span></p><p>⟦By noon the
    wind had dropped, and the descent was almost dull.⟧</p><footer><a href="/t">hiking</a></footer></article> <div
    id="disqus_thread"><noscript>Turn on scripts.</noscript></div>""",
    """<div class="top"><a href="/">Reviews</a> | <a href="/f">Forum</a> | <a href="/l">Log in</a></div><div
    class="wrap"> <div class="review"><h1>⟦A quiet kettle, at last⟧</h1><div>⟦It boils a liter in three minutes, and you
    can hold a conversation beside it.⟧</div><div>⟦The lid is stiff, and the cord is too short for most
    kitchens.⟧</div></div> <div class="talkback"><div class="tb"><div>kettlefan <time>Monday</time></div><div>Mine
    leaked after a month, so keep the receipt.</div></div><div class="tb"><div>teatime <time>Tuesday</time></div><div>No
    trouble here in two years. </div></div></div></div><div class="copyright">All rights reserved.</div>""",
]


def _parse_expected_text(annotated_page: str) -> str:
    blocks = re.findall("⟦(.*?)⟧", annotated_page, re.DOTALL)
    return "\n".join(
        " ".join(html.unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
    )


HANDWRITTEN_PAGES = {
    re.sub("[⟦⟧]", "", page): _parse_expected_text(page) for page in _ANNOTATED_PAGES
}
