import pyarrow as pa

from terrafoot.functions.polygon_text import checked

# Made up for the test: one text for each way in which a polygon can be right or wrong.
TEXTS = {
    "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))": None,
    " polygon((0 0,4 0,4 4,0 4,0 0) ,(1 1,1 2,2 2,2 1,1 1))\t": None,
    "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))": None,
    "POLYGON ((0 0, 4 4, 4 0, 0 4, 0 0))": "self_crossing",
    "POLYGON ((0 0, 4 0, 2 0, 2 3, 0 0))": "self_crossing",  # runs back over its own edge
    "POLYGON ((0 0, 4 0, 4 4, 2 0, 0 4, 0 0))": "self_crossing",  # touches itself
    "POLYGON ((0 0, 4 0, 4 4, 0 4))": "unclosed",
    "POLYGON ((0 0, 4 0, 0 0))": "too_few_points",
    "POLYGON ((0 0, 4 0, 4": "unparsable",
    "POLYGON ((np.float64(0) 0, 1 0, 1 1, 0 0))": "unparsable",
    "LINESTRING (0 0, 1 1)": "unparsable",
    "POLYGON EMPTY": "empty",
    "multipolygon ( empty )": "empty",
    "  ": "blank",
    "": "blank",
    None: "null",
}


def test_every_text_of_a_batch_gets_its_own_reason():
    found = checked(pa.array(list(TEXTS)))
    assert found.field("reason").to_pylist() == list(TEXTS.values())
    shapes = found.field("parts").to_pylist()
    assert [[len(ring) for ring in part] for part in shapes[1]] == [[5, 5]]
    assert [[len(ring) for ring in part] for part in shapes[2]] == [[4], [4]]
    assert shapes[2][1][0][1] == {"x": 6.0, "y": 5.0}
    assert [s is None for s in shapes] == [why in {"unparsable", "empty", "blank", "null"} for why in TEXTS.values()]


def test_numbers_may_be_written_in_any_form():
    (shape,) = checked(pa.array(["POLYGON ((.5 1e-3, +4. -0.25, 4E0 4, .5 1e-3))"])).field("parts").to_pylist()
    assert [(q["x"], q["y"]) for q in shape[0][0]] == [(0.5, 0.001), (4, -0.25), (4, 4), (0.5, 0.001)]


def test_a_batch_may_hold_no_polygon_at_all():
    assert checked(pa.array([None, "x"])).to_pylist() == [{"parts": None, "reason": "null"}, {"parts": None, "reason": "unparsable"}]
    assert len(checked(pa.array([], pa.string()))) == 0
