"""Synthetic web pages with common layouts and known main text.

Crawl data is unlabeled, and a sample may cover few layouts. These pages train the extractor on types of boilerplate
that it might otherwise first see in production. Their ids and classes are often unknown or misleading, so the model
also learns to rely on structure.
"""

from random import Random
from string import ascii_lowercase

from sunfleet.llm.page_names import NAME_KINDS

_BOILERPLATE_KINDS = ("advert", "comments", "furniture", "doubtful")


class _SyntheticPage:
    def __init__(self, seed: int):
        self.random, self.main_text = Random(seed), []
        self.is_semantic, self.paragraph_words = self.chance(0.65), self.pick(
            8, 25, 40, 80, 160
        )
        self.is_brief = self.chance(0.25)
        self.clutter = (
            self.pick(0, 0.2) if self.is_brief else self.pick(0.1, 0.5, 0.5, 0.7)
        )
        self.foreign_share, self.styled_share = self.pick(0, 0.3, 0.6, 1), self.pick(
            0, 0, 0.3, 0.8
        )
        self.has_anchors = self.chance(0.5)
        self.is_enclosed = False

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, *options):
        return self.random.choice(options)

    def words(
        self, min_words: int, max_words: int, punctuation: tuple[str, ...] = ("",)
    ) -> str:
        lengths = self.random.choices(
            range(2, 9), k=self.random.randint(min_words, max_words)
        )
        words = (
            "".join(self.random.choices(ascii_lowercase, k=length))
            for length in lengths
        )
        return " ".join(word + self.random.choice(punctuation) for word in words)

    def prose(self, max_words: int) -> str:
        return self.words(1, max_words, ("",) * 10 + (",", ".")) + self.pick(
            *"......!?"
        )

    def repeated(self, render, min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def hint(self, *kinds: str) -> str:
        return self.pick(*NAME_KINDS[self.pick(*kinds)].split()).rstrip("*")

    def style(self) -> str:
        """Randomly return a meaningless class attribute or an empty string."""
        return (
            f' class="{self.words(1, 2).replace(" ", self.pick(" ", "-"))}"'
            * self.chance(self.styled_share)
        )

    def anchor(self) -> str:
        """Generate a heading slug id, which may contain boilerplate keywords such as "cookies" or "search"."""
        words = [
            *self.words(0 if self.chance(0.15) else 1, 2).split(),
            self.hint(*_BOILERPLATE_KINDS, *["doubtful"] * 3),
        ]
        words = (
            self.random.sample(words, len(words))
            if self.chance(0.6)
            else self.words(1, 3).split()
        )
        return f' id="{"-".join(words)}"' * self.has_anchors

    def box(
        self, semantic_tag: str, inner_html: str, *kinds: str, is_told: bool = False
    ) -> str:
        """Wrap `inner_html` in a boilerplate container.

        Its id or class may be random or missing, unless `is_told` says that only the name distinguishes it from
        the article.
        """
        if self.is_semantic and semantic_tag:
            return f"<{semantic_tag}{self.style()}>{inner_html}</{semantic_tag}>"
        attribute = self.pick("class", "class", "id")
        name = self.hint(*kinds)
        if self.chance(self.foreign_share) and not is_told:
            name = self.words(0, 1)
        elif attribute == "class":
            name = self.pick(
                name,
                name,
                f"{self.hint('content')}-{name}",
                f"{name}-{self.words(1, 1)}",
            )
        is_list = inner_html.startswith("<li")
        tag = (
            self.pick("ol", "ul")
            if is_list
            else self.pick("div", "div", "section", "div" if "<" in inner_html else "p")
        )
        return (
            f'<{tag} {attribute}="{name}">{inner_html}</{tag}>'
            if name
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def nested(self, inner_html: str) -> str:
        for _ in range(self.pick(0, 0, 0, 0, 1, 2, 6)):
            inner_html = f"<div{self.style()}>{inner_html}</div>"
        return inner_html

    def links(self, max_words: int) -> str:
        def render_link() -> str:
            return f'<a href="/"{class_attr}>{self.words(1, max_words)}</a>'

        class_attr = self.style()
        separator = self.pick(" | ", " ")
        if self.chance(0.3):
            return self.repeated(lambda: render_link() + separator, 2, 8)
        return f"<ul>{self.repeated(lambda: f'<li>{render_link()}</li>', 2, 6)}</ul>"

    def menu(self) -> str:
        return self.box("nav", self.links(2), "furniture", "doubtful")

    def notice(self) -> str:
        inner_html = self.pick("{}", "<p>{}</p>", '{} <a href="/">more</a>').format(
            self.prose(self.pick(6, 40))
        )
        return self.box("", inner_html, "advert", "furniture", "doubtful", is_told=True)

    def form(self) -> str:
        return f"<form><p>{self.prose(15)}</p><label>{self.words(1, 3)}</label><input><button>go</button></form>"

    def sidebar(self) -> str:
        teaser = self.pick(
            "", "<p>{}</p>", "<article><p>{}</p></article>" * self.is_semantic
        ).format(self.prose(50))
        inner_html = (
            f"<h3>{self.words(1, 3)}</h3>" * self.chance(0.8) + teaser + self.links(8)
        )
        return self.box(
            self.pick("aside", "aside", ""),
            inner_html,
            "furniture",
            "doubtful",
            is_told=bool(teaser),
        )

    def comments(self, is_inside: bool = False) -> str:
        """Render a comment thread.

        Outside a titled article, it may omit the id or class hint, the container or the bylines, but not all three.
        """
        tag = self.pick("div", "li", "article" if self.is_semantic else "div")
        class_attr = self.style()
        bylines = [
            "<b>{}</b>",
            "<cite>{}</cite>",
            "<div>{} <time>3 May</time></div>",
            "<p><b>{}</b> says:</p>",
        ]
        byline = self.pick(
            *bylines, *["<footer>{}</footer>", "<header>{}</header>"] * self.is_semantic
        )
        is_anonymous = self.chance(0.35)
        byline = self.pick("", "", "<h4>{}</h4>") if is_anonymous else byline
        body = self.pick(
            "<p>{}</p>",
            "<p>{}</p>",
            "<div>{}</div>",
            "{}" if is_anonymous else "<p>{}</p>",
        )

        def render_comment() -> str:
            return f"<{tag}{class_attr}>{byline.format(self.words(1, 2))}{body.format(self.prose(max_words))}</{tag}>"

        max_words = self.pick(12, 30, 80)
        is_outside_article = self.is_enclosed and not is_inside
        thread = self.repeated(render_comment, 1 if is_outside_article else 2, 5)
        if tag == "article" and is_outside_article and self.chance(0.5):
            return thread
        if self.chance(0.6):
            heading = self.pick("<h2>{}</h2>", "<h3>{}</h3>").format(self.words(1, 3))
            thread = heading + (f"<ol>{thread}</ol>" if tag == "li" else thread)
        kinds = ["comments"] * 3 + ["doubtful"]
        return self.box(
            "", thread, *kinds, is_told=is_anonymous and not is_outside_article
        )

    def main(self, tag: str, text: str, attributes: str = "") -> str:
        """Record `text` as main text and render it as a block, sometimes with an inline link, styled span or ad."""
        self.main_text.append(text)
        split_idx = self.random.randrange(len(text) // 2 + 1)
        boilerplate_attr = self.pick(
            f'class="{self.hint("advert", "advert", "doubtful")}"',
            'class="ad"',
            "hidden",
        )
        template_weights = {
            "{}": 24,
            '<a href="/">{}</a>': 5,
            f'<span class="{self.words(1, 1)}">{{}}</span>': 3,
            self.pick("<code>{}</code>", "<cite>{}</cite>", "<time>{}</time>"): 1,
            f"{{}}<span {boilerplate_attr}>{self.prose(8)}</span>": 2 * (tag == "p"),
        }
        template = self.random.choices(
            list(template_weights), list(template_weights.values())
        )[0]
        split_idx = (
            len(text)
            if self.chance(0.3) and (tag == "p" or "<a" not in template)
            else split_idx
        )
        return f"<{tag}{attributes or self.style()}>{template.format(text[:split_idx])}{text[split_idx:]}</{tag}>"

    def paragraph(self) -> str:
        return self.main("p", self.prose(self.paragraph_words))

    def lone_link(self) -> str:
        self.main_text.append(text := self.pick(self.words(1, 10), self.prose(12)))
        return f'<p><a href="/">{text}</a></p>'

    def listing(self) -> str:
        parts = [self.words(1, 6) for _ in range(self.random.randint(1, 4))]
        self.main_text.append(" ".join(parts))
        css_classes = (
            "comment",
            "comment",
            "token comment",
            "hljs-comment",
            "keyword",
            "string",
        )
        lines = (
            self.pick(
                part, *[f'<span class="{self.pick(*css_classes)}">{part}</span>'] * 2
            )
            for part in parts
        )
        return self.pick("<pre>{}</pre>", "<pre><code>{}</code></pre>").format(
            "\n".join(lines)
        )

    def chapter(self) -> str:
        heading = (
            self.main(self.pick("h2", "h3"), self.words(1, 6))
            if self.chance(0.85)
            else ""
        )
        return f"<section{self.anchor()}>{heading}{self.paragraph()}{self.repeated(self.article_block, 0, 2)}</section>"

    def article_block(self) -> str:
        def render_item() -> str:
            return self.main("li", self.pick(self.words(1, 8), self.prose(20)))

        def render_row() -> str:
            return f"<tr>{self.repeated(lambda: self.main('td', self.words(1, 4)), 2, 3)}</tr>"

        block_weights = {
            self.paragraph: 20,
            self.lone_link: 2,
            self.listing: 2,
            lambda: self.main(
                self.pick("div", "blockquote", "pre"), self.prose(self.paragraph_words)
            ): 2,
            lambda: self.pick(
                "<blockquote>{}</blockquote>", "<figure><img>{}</figure>"
            ).format(self.paragraph()): 2,
            lambda: self.main("h2", self.words(1, 6), self.anchor())
            + self.paragraph(): 8,
            lambda: f"<ul>{self.repeated(render_item, 2, 5)}</ul>": 3,
            lambda: f"<ol>{self.repeated(lambda: f'<li>{self.paragraph()}</li>', 2, 4)}</ol>": 1,
            lambda: f"<table>{self.repeated(render_row, 1, 4)}</table>": 1.5,
            lambda: self.repeated(self.chapter, 1, 3): 4,
            lambda: self.pick(
                self.notice, self.notice, self.menu, self.form, self.sidebar
            )(): 6,
        }
        return self.random.choices(list(block_weights), list(block_weights.values()))[
            0
        ]()

    def article(self) -> str:
        title = (
            self.main("h1", self.words(1, 12))
            if self.chance(0.6 if self.is_brief else 0.9)
            else ""
        )
        body = self.repeated(
            self.paragraph,
            self.is_brief or self.chance(0.9),
            self.pick(*[1, 1, 2, 3] * 6, 80),
        )
        body += self.repeated(
            self.article_block, 0, 0 if self.is_brief else self.pick(2, 9)
        )
        if len(self.main_text) == bool(title):
            body += self.chapter()
        class_attr = self.pick(
            self.style(),
            f' class="post {self.pick("category", "tag")}-{self.hint(*_BOILERPLATE_KINDS)}"',
        )
        content_div = f'<div class="{self.hint("content")}">{{}}</div>'
        semantic_wrappers = [
            *[f"<article{class_attr}>{{}}</article>"] * 2,
            "<main>{}</main>",
            "<main><article>{}</article></main>",
        ]
        wrapper = self.pick(
            content_div,
            content_div,
            f"<div{class_attr}>{{}}</div>",
            "{}",
            *semantic_wrappers * 3 * self.is_semantic,
        )
        title = (
            f"<header>{title}</header>"
            if wrapper in semantic_wrappers and self.chance(0.2)
            else title
        )
        body = content_div.format(body) if self.chance(0.3) else self.nested(body)
        self.is_enclosed = wrapper in semantic_wrappers or (
            wrapper != "{}" and bool(title)
        )
        return wrapper.format(
            title + body + self.comments(is_inside=True) * self.chance(0.15)
        )

    def some(self, *renderers) -> str:
        return "".join(
            render()
            for render in self.random.sample(renderers, len(renderers))
            if self.chance(self.clutter)
        )

    def html(self) -> str:
        content = (
            self.some(self.notice)
            + self.nested(self.article())
            + self.comments() * self.chance(0.45)
        )
        wrappers = ["{}", "{}", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>"]
        content += self.some(self.form, self.notice)
        content = self.pick(
            *wrappers, *["<main>{}</main>"] * 2 * self.is_semantic
        ).format(content)
        columns = "".join(self.random.sample([content, self.some(self.sidebar)], 2))
        wrappers += [
            '<div class="sidebar-layout">{}</div>',
            '<div id="content">{}</div>',
            "<form>{}</form>",
        ]
        site_name = self.pick("<div>{}</div>", "<h1>{}</h1>", "<p>{}</p>", "{}").format(
            self.words(1, 8)
        )
        header = self.box(
            "header",
            site_name + self.some(self.menu, self.form),
            "furniture",
            is_told=True,
        )
        footer = self.box(
            "footer",
            self.prose(25) + self.some(self.menu),
            "furniture",
            is_told=not self.is_enclosed,
        )
        top = header * self.chance(self.clutter) + self.some(self.menu, self.notice)
        bottom = footer * self.chance(1.4 * self.clutter)
        return f"<html><body>{top}{self.pick(*wrappers).format(columns)}{bottom}</body></html>"


def example_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    page = _SyntheticPage(seed)
    return page.html(), "\n".join(page.main_text)
