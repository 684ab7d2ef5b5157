"""Exception types that callers may want to handle separately."""


class MissingDataError(FileNotFoundError):
    """A required table or model is missing or only partially written."""


class WorkspaceMismatchError(ValueError):
    """A workspace was opened with a different source directory than its tables were built from."""


class TooLargeError(ValueError):
    """Data that must stay small, such as a catalogue or a model, exceeds its size limit."""


class LeakageError(ValueError):
    """A predictor would leak the target."""


class SingleClassError(ValueError):
    """The training data for a binary classifier is missing one of the two classes."""
