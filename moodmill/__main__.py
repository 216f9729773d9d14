"""``python -m moodmill JOB DATA_DIR``: run one job from the command line."""

from moodmill.cli import main

if __name__ == "__main__":
    main()
