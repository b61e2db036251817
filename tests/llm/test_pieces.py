"""What a Python worker keeps of the pieces that it has encoded."""

from admitrisk.llm import pieces


def letters(texts):
    return [[ord(c) for c in text] for text in texts]


def test_a_second_model_frees_the_pieces_of_the_first():
    first, second = (pieces.PieceIds(str.split, letters) for _ in range(2))
    before = first.encode_texts(["ab cd", "ab"])[0].tolist()
    second.encode_texts(["ef"])
    assert not first.places and len(first.ids) == 0 and len(second.places) == 1
    assert first.encode_texts(["ab cd", "ab"])[0].tolist() == before == [97, 98, 99, 100, 97, 98]


def test_long_pieces_are_forgotten_by_their_size(monkeypatch):
    monkeypatch.setattr(pieces, "MOST_CHARACTERS", 100)
    ids = pieces.PieceIds(str.split, letters)
    ids.encode_texts(["x" * 101])
    assert ids.encode_texts(["yz"])[0].tolist() == [121, 122] and list(ids.places) == ["yz"]
