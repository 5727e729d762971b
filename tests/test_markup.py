from resultframe.functions.markup import page_reader
from resultframe.scraping import pages
from tests.support.made_up import mark, page, make_response
from tests.support.tables import make_df, collect_rows

# Synthetic HTML fragments to concatenate in arbitrary order, which mostly yields malformed pages.
HTML_FRAGMENTS = [
    *(
        "<table id=AutoNumber3>",
        "<DIV title='a > b' ID=\"AutoNumber4\">",
        "<tr id = 'AutoNumber5'>",
    ),
    *(
        "<p id=autonumber3>",
        "<input id=AutoNumber4>",
        "<p data-id=AutoNumber3>",
        "<p title='id=AutoNumber3'>",
    ),
    "<p id=x id='&#65;utoNumber3'>",
    *(
        "<table>",
        "</table>",
        "</div>",
        "</p>",
        "<b>",
        "</B >",
        "</span>",
        "<br>",
        "<br/>",
        "<td/>",
        "<a href=x/>",
    ),
    *[
        "<tr>",
        "<TR VALIGN=top>",
        "</tr>",
        "<td>",
        "<td class='v'>",
        "</td>",
        "</TD>",
        "<th>",
        "</th>",
    ]
    * 3,
    *(
        "<!-- <td>x</td> -->",
        "<script>'<tr><td>y'</script>",
        "<STYLE>td{}</STYLE>",
        "<scripted>",
        "<![CDATA[x>y]]>",
    ),
    *(
        "A ",
        " B",
        "&nbsp;C",
        " &amp; ",
        "&#x41;",
        "&lt;td&gt;",
        "1 < 2",
        "\n",
        " ",
        "é",
    ),
]


def cells(inner_html):
    return page_reader(["t"])(f"<table id=t>{inner_html}")[1][0]


def test_text_nodes_are_stripped_and_joined_without_separator():
    assert cells(
        "<tr><td>&nbsp;Computing <i>lab</i> </td><td></td><th>x</th></tr>"
    ) == [["Computinglab", ""]]


def test_unclosed_cells_nest_and_nested_tables_are_included():
    assert cells("<tr><td>a<td>b<td>c</tr><tr><td><table><tr><td>d</table>e") == [
        ["abc", "bc", "c"],
        ["de", "d"],
        ["d"],
    ]


def test_page_truncated_inside_markup_keeps_preceding_content():
    for truncated_markup in (
        "<td cla",
        "<td class='x",
        "</t",
        "<!-- <td>b",
        "<script><td>b",
    ):
        assert cells(f"<tr><td>a{truncated_markup}") == [["a"]]


def test_pages_with_identical_tags_return_their_own_text():
    parse_page = page_reader(["t"])
    assert [parse_page(f"<p id=t><tr><td>{text}")[1] for text in "ab"] == [
        [[["a"]]],
        [[["b"]]],
    ]


def test_page_with_many_unmatched_tags_is_fully_parsed():
    assert cells(
        "<b>" * 50_000 + "</i>" * 50_000 + "<tr><td>last" + "<a x='" * 50_000
    ) == [["last"]]


def test_custom_page_layout_parses_another_site(spark):
    html = (
        page("7", mark("MTH", "A"))
        .replace("Personal Details", "Candidate")
        .replace("AutoNumber4", "papers")
    )
    responses_df = make_df(spark, "responses", [make_response(1, "7", html)])
    layout = pages.PageLayout(
        marker="Candidate", marks_table="papers", result_cell=(2, 0)
    )
    (row,) = collect_rows(pages.get_accepted_pages(responses_df, layout))
    assert (row["student"]["course"], row["marks"], row["result"]) == (
        "Arts & Science",
        [mark("MTH", "A")],
        "I",
    )
    assert pages.get_accepted_pages(responses_df).isEmpty()
