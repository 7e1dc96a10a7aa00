"""Output tables that remain consistent after interrupted writes and batch replays."""
