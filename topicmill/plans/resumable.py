"""Resumable Lloyd runs that checkpoint their centroids after every iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from topicmill.functions.text import DEFAULT_SEED
from topicmill.operators.centroids import Centroids
from topicmill.operators.lloyd import Lloyd
from topicmill.plans.clustering import Corpus, Mode, Run
from topicmill.sources.snapshots import SnapshotStore


class StateMismatch(ValueError):
    """Raised when the saved state was created with different arguments or a different corpus."""


def run_lloyd(
    lines: DataFrame,
    state_folder: str,
    config: Run,
    seed: int = DEFAULT_SEED,
    stop_after: int | None = None,
) -> Centroids:
    """Start or resume a run, and return its latest centroids.

    ``stop_after`` pauses the run after that many total iterations. Checkpointed iterations are
    never recomputed, and a completed run just loads its result.
    """
    if not config.mode.is_lloyd:
        raise ValueError(
            f"only the Lloyd modes can be resumed, not {config.mode.value}"
        )
    snapshots = SnapshotStore(lines.sparkSession, state_folder)
    arguments = {
        "mode": config.mode.value,
        "k": config.k,
        "iterations": config.iterations,
        "seed": seed,
        **_corpus_fingerprint(lines),
    }
    checkpoint = snapshots.latest()
    if checkpoint and checkpoint.facts["arguments"] != arguments:
        raise StateMismatch(
            f"{state_folder} was saved with {checkpoint.facts['arguments']}, not {arguments}"
        )

    completed = checkpoint.version if checkpoint else 0
    target = (
        config.iterations if stop_after is None else min(stop_after, config.iterations)
    )
    centroids = (
        Centroids.from_vectors(checkpoint.table("centroids")) if checkpoint else None
    )
    if checkpoint and (checkpoint.facts["converged"] or completed >= target):
        return centroids

    def save_checkpoint(
        iteration: int, updated: Centroids, converged: bool = False
    ) -> None:
        snapshots.commit(
            completed + iteration,
            {"centroids": updated.vectors()},
            arguments=arguments,
            converged=converged,
        )

    with Corpus(lines, seed) as corpus:
        if not checkpoint:
            centroids = corpus.start(config)
            save_checkpoint(0, centroids)
        clustering = Lloyd(target - completed, after_move=save_checkpoint).fit(
            corpus.members(config.mode), centroids
        )
    if completed + clustering.iterations < target:
        # Converged early: the next iteration would be a no-op, so record it as the final one.
        save_checkpoint(clustering.iterations + 1, clustering.centroids, converged=True)
    return clustering.centroids


def resume_lloyd(lines: DataFrame, state_folder: str) -> Centroids:
    """Finish the run in ``state_folder`` using its original arguments."""
    args = SnapshotStore(lines.sparkSession, state_folder).current().facts["arguments"]
    return run_lloyd(
        lines,
        state_folder,
        Run(Mode(args["mode"]), args["k"], args["iterations"]),
        args["seed"],
    )


def _corpus_fingerprint(lines: DataFrame) -> dict:
    """Compute an order-independent fingerprint of the corpus."""
    count, checksum = lines.agg(
        F.count("*"), F.sum(xxhash64("text").cast("decimal(38,0)"))
    ).first()
    return {"lines": count, "text_digest": str(checksum)}
