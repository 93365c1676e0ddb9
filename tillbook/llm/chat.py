"""Format conversations for training and validate their turn order with a finite-state machine.

Only native Spark expressions are used. A long conversation is split into pieces that are formatted
in parallel. Each piece is summarised by the end state it reaches from every possible start state,
and only these small summaries are aggregated to validate the whole conversation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.chat_template import ChatTemplate
from tillbook.llm.frames import MAX_BIGINT


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_piece: int = 1024,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`. Other columns are ignored.

    Returns one row per conversation, or per range of `turns_per_piece` turn numbers in a long one,
    with `conv_id`, the zero-based `piece` index, `n_pieces`, the piece's `segments` with their loss
    flags, and their concatenated `text`. Invalid conversations are formatted too, and each row has
    the validation result for its whole conversation: `problem` is null, `unfinished`, or
    `out_of_order` with the zero-based position in `first_bad_turn`.

    Null roles and texts are treated as empty. Turns are sorted by number (nulls last), then by role
    and text. Duplicate rows become duplicate turns, and rows with a null `conv_id` form a single
    conversation. Empty input gives empty output.
    """
    if turns_per_piece < 1:
        raise ValueError("a piece needs at least one turn")
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(MAX_BIGINT))
    string_columns = [
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
        for c in ("role", "text")
    ]
    normalised = turns.select("conv_id", turn_number.alias("turn"), *string_columns)
    # Structs compare equal even with null fields, so the join below reuses this partitioning.
    piece_key = F.expr(f"struct(conv_id, turn DIV {turns_per_piece} AS stretch)")
    pieces = normalised.withColumn("key", piece_key).groupBy("key")

    def collect_sorted_turns(*columns: str) -> DataFrame:
        return pieces.agg(
            F.sort_array(F.collect_list(F.struct("turn", *columns))).alias("turns")
        )

    segments = F.flatten(
        F.transform("turns", lambda turn: template.segments(turn.role, turn.text))
    )
    return (
        collect_sorted_turns("role", "text")
        .join(
            _validate_conversations(
                collect_sorted_turns("role"), _RoleStateMachine(template)
            ),
            "key",
        )
        .withColumn("segments", segments)
        .select(
            "key.conv_id",
            "piece",
            "n_pieces",
            "segments",
            F.array_join("segments.text", "").alias("text"),
            "problem",
            "first_bad_turn",
        )
    )


class _RoleStateMachine:
    """State machine over the template's states, indexed from 0, plus an absorbing error state.

    Progress is a struct of the current `state` and the number of turns `accepted` so far.
    """

    def __init__(self, template: ChatTemplate):
        state_ids = {state: index for index, state in enumerate(template.transitions)}
        self.stuck = len(state_ids)
        self.final_states = [state_ids[state] for state in template.final_states]
        transition_maps = [
            F.create_map(
                *(
                    F.lit(x)
                    for role, target in transitions.items()
                    for x in (role, state_ids[target])
                )
            )
            for transitions in (*template.transitions.values(), {})
        ]
        self.moves = F.array(
            *(mapping.cast("map<string, int>") for mapping in transition_maps)
        )

    def outcomes(self, roles: Column) -> Column:
        """Return the progress after consuming `roles` from each possible start state."""

        def step(progress: Column, role: Column) -> Column:
            next_state = F.try_element_at(self.moves[progress.state], role)
            accepted = progress.accepted + next_state.isNotNull().cast("bigint")
            return _progress_struct(F.coalesce(next_state, F.lit(self.stuck)), accepted)

        states = F.sequence(F.lit(0), F.lit(self.stuck))
        return F.transform(
            states,
            lambda state: F.reduce(roles, _progress_struct(state, F.lit(0)), step),
        )

    def run(self, piece_outcomes: Column) -> Column:
        """Return the progress after applying each piece's outcome, from the initial state."""

        def step(progress: Column, outcomes: Column) -> Column:
            outcome = outcomes[progress.state]
            return _progress_struct(outcome.state, progress.accepted + outcome.accepted)

        return F.reduce(piece_outcomes, _progress_struct(F.lit(0), F.lit(0)), step)


def _progress_struct(state: Column, accepted: Column) -> Column:
    return F.struct(state.alias("state"), accepted.cast("bigint").alias("accepted"))


def _validate_conversations(pieces: DataFrame, machine: _RoleStateMachine) -> DataFrame:
    """Number each conversation's pieces and attach the conversation's validation result to each."""
    summary = F.struct("key", machine.outcomes(F.col("turns.role")).alias("outcomes"))
    is_out_of_order = F.col("end.state") == machine.stuck
    is_unfinished = ~F.col("end.state").isin(machine.final_states)
    return (
        pieces.groupBy("key.conv_id")
        .agg(F.sort_array(F.collect_list(summary)).alias("reports"))
        .withColumns(
            {
                "end": machine.run(F.col("reports.outcomes")),
                "n_pieces": F.size("reports"),
            }
        )
        .select(
            F.posexplode("reports.key").alias("piece", "key"),
            "n_pieces",
            F.when(is_out_of_order, "out_of_order")
            .when(is_unfinished, "unfinished")
            .alias("problem"),
            F.when(is_out_of_order, F.col("end.accepted")).alias("first_bad_turn"),
        )
    )
