import threading

import pytest

from dewline.filesystem import Folder
from dewline.sources.swap import FileSwap
from tests.helpers import Stopped, stop

FILE_NAMES = [f"day={i % 3}/{i}" for i in range(40)]


@pytest.mark.parametrize("side", ["leaving", "arriving"])
def test_swap_moves_files_in_parallel_and_recovers_from_partial_failure(
    spark, tmp_path, monkeypatch, side
):
    for folder, text in (
        (tmp_path / "data", "old"),
        (tmp_path / "data.work/staged-1", "new"),
    ):
        for name in FILE_NAMES:
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_text(text)
    original_move, thread_ids = Folder.move, set()
    failing_file = FILE_NAMES[20] if side == "leaving" else f"staged-1/{FILE_NAMES[20]}"

    def move_or_stop(folder: Folder, name: str, *target) -> None:
        thread_ids.add(threading.get_ident())
        return stop() if name == failing_file else original_move(folder, name, *target)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "move", move_or_stop)
        FileSwap(spark, str(tmp_path / "data")).exchange(
            "staged-1", FILE_NAMES, {f"staged-1/{name}": name for name in FILE_NAMES}
        )
    FileSwap(spark, str(tmp_path / "data")).complete()

    assert len(thread_ids) > 1
    assert [file.read_text() for file in tmp_path.glob("data/*/*")] == ["new"] * len(
        FILE_NAMES
    )
    assert [
        file.read_text() for file in tmp_path.glob("data.work/replaced/1/[0-9]*")
    ] == ["old"] * len(FILE_NAMES)
