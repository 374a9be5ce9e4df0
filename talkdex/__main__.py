"""CLI entry point for ``python -m talkdex`` and ``spark-submit``."""

from talkdex.cli import main

if __name__ == "__main__":
    main()
