"""Synthetic web pages with randomized markup styles and ground-truth article text."""

import random

from tests.llm.corpora import random_text

_TAGS = {"header": "header", "sidebar": "aside", "footer": "footer", "post": "article"}


def random_page(seed: int) -> tuple[str, list[str]]:
    """Generate a page and return its HTML and the text blocks of its article."""
    rng = random.Random(seed)
    use_semantic_tags = rng.random() < 0.3
    class_naming = rng.choice(["telling", "opaque", "none"])
    paragraph_template = rng.choice(
        ["<p>{}</p>", "<p>{}</p>", "<p>{}", "<div>{}</div>", "{}<br><br>"]
    )

    def make_element(role: str, *content: str) -> str:
        tag = _TAGS.get(role, "div") if use_semantic_tags else "div"
        class_attr = {
            "telling": f" class={role}",
            "opaque": f" class=x{role[::-1]}",
            "none": "",
        }[class_naming]
        return f"<{tag}{class_attr}>{''.join(content)}</{tag}>"

    def maybe_include(markup: str) -> str:
        return markup * (rng.random() < 0.5)

    def make_links(count: int) -> str:
        items = (f"<li><a href=/>{random_text(rng, 4)}</a>" for _ in range(count))
        return f"<ul>{''.join(items)}</ul>"

    def add_article_block(template: str, n_words: int) -> str:
        article_blocks.append(random_text(rng, n_words))
        return template.format(article_blocks[-1])

    def add_section() -> str:
        lengths = (
            int(rng.lognormvariate(3.5, 0.8)) + 1 for _ in range(rng.randrange(1, 7))
        )
        markup = "".join(
            add_article_block(paragraph_template, n_words) for n_words in lengths
        )
        if rng.random() < 0.4:
            markup += add_article_block("<h2>{}</h2>", 3) + add_article_block(
                "<ul><li>{}</ul>", 8
            )
        return markup

    article_blocks = []
    headline, body = add_article_block("<h1>{}</h1>", 7), [add_section(), add_section()]
    if rng.random() < 0.3:
        body = [make_element("text", section) for section in body]
    body = maybe_include(make_element("ad", random_text(rng, 12))).join(body)
    if rng.random() < 0.4:
        body = make_element("entry", body)
    comments = (
        make_element(
            "comment",
            make_element("author", random_text(rng, 2)),
            f"<p>{random_text(rng, rng.randrange(5, 90))}",
        )
        for _ in range(rng.randrange(8))
    )
    comment_slots = [make_element("comments", *comments), ""]
    rng.shuffle(comment_slots)
    columns = [
        make_element(
            "post", headline, body, maybe_include(make_links(3)), comment_slots[0]
        )
        + comment_slots[1],
        make_element("sidebar", make_links(6), f"<p>{random_text(rng, 30)}</p>"),
    ]
    rng.shuffle(columns)
    layout = rng.choice(
        ["{}{}", make_element("page", "{}{}"), "<table><tr><td>{}<td>{}</table>"]
    )
    page_parts = [
        f"<title>{rng.choice([article_blocks[0], 'Home'])} - Site</title>",
        make_element("header", "<a href=/>Site</a>", make_links(7)),
        maybe_include(
            make_element("notice", f"<p>{random_text(rng, 25)}</p><button>OK</button>")
        ),
        layout.format(*columns),
        make_element("footer", f"<p>{random_text(rng, 20)}</p>"),
    ]
    return "".join(page_parts), article_blocks
