"""Exceptions raised for problems with job inputs."""


class EmptyInputError(ValueError):
    """Too few valid rows remain for the job to produce a meaningful result."""


class ModelNotFoundError(FileNotFoundError):
    """No model was found in the model directory or model registry."""


class ConcurrentModificationError(FileExistsError):
    """Another job changed the active model after this job planned its update."""
