"""A batch of landed responses, parsed once and ready to be read resource by resource."""

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from cashloom.functions.expressions import columns, sql_literals, named
from cashloom.ingest.items import parse_items
from cashloom.ingest.responses import (
    IS_ESSENTIAL,
    REQUEST_KEY,
    items_to_json,
    parse_pages,
    deduplicate_stored_attempts,
)
from cashloom.session import materialize, release
from cashloom.settings import DEFAULT_SETTINGS, RUN_KEYS, ExtractionSettings
from cashloom.sources.schemas import RESOURCE_FIELDS

# The raw table that holds, as JSON text, the items of resources without a schema.
OTHER_RESOURCES = "outros_recursos"


class Extraction:
    """The pages that count, and the items of the requests that did not fail.

    One bad page fails its whole request, so no item can be used before all pages are parsed. The
    parsed pages are therefore staged, in one partition for each resource. ``only`` limits the
    resources that are read, and ``skip_aborted`` leaves out the runs with an essential failure.
    """

    def __init__(
        self,
        responses: DataFrame,
        settings: ExtractionSettings = DEFAULT_SETTINGS,
        only: Collection[str] = (),
        skip_aborted: bool = False,
    ):
        self.settings = settings
        self._skip_aborted = skip_aborted
        if only:
            responses = responses.where(f"recurso IN ({sql_literals(only)})")
        if settings.disabled:
            responses = responses.where(
                f"recurso NOT IN ({sql_literals(settings.disabled)})"
            )

        raw_table = f"if(recurso IN ({sql_literals(RESOURCE_FIELDS)}), recurso, '{OTHER_RESOURCES}')"
        pages = parse_pages(deduplicate_stored_attempts(responses)).withColumns(
            columns(corpo="if(good, NULL, corpo)", raw_table=raw_table)
        )
        self._pages = materialize(pages.drop("body"), "raw_table")
        self.bad_pages = self._pages.where("NOT good")
        # Most failures are single pages without items. Only the few that spoil other pages have to
        # meet the pages, and written out, they are seen to be small enough to spare a shuffle.
        self._spoilers = materialize(
            get_request_outcomes(self._pages).where(
                f"failed AND (item_count > 0 OR {IS_ESSENTIAL})"
            )
        )

    def aborted_runs(self) -> DataFrame:
        """The run of each essential request that failed."""
        return self._spoilers.where(IS_ESSENTIAL).select(*RUN_KEYS)

    def without_aborted(self, rows: DataFrame) -> DataFrame:
        """The rows of the runs in which no essential request failed."""
        return rows.join(self.aborted_runs(), list(RUN_KEYS), "left_anti")

    @cached_property
    def pages(self) -> DataFrame:
        """The last response to each call of the runs that are processed."""
        return self.without_aborted(self._pages) if self._skip_aborted else self._pages

    @cached_property
    def usable_pages(self) -> DataFrame:
        """The pages of the requests that did not fail."""
        return self.pages.join(self._spoilers, list(REQUEST_KEY), "left_anti")

    def runs_answered(self, resource: str) -> DataFrame:
        """The runs that asked for a resource, and in which no request for it failed."""
        runs = self.pages.where(f"raw_table = '{resource}'").groupBy(*RUN_KEYS)
        return (
            runs.agg(*named(answered="bool_and(good)"))
            .where("answered")
            .select(*RUN_KEYS)
        )

    def items(self, resource: str, fields: Sequence[str] = ()) -> DataFrame:
        """The typed items of a resource, each with its run, parameter, page and place."""
        pages = self.usable_pages.where(f"raw_table = '{resource}'")
        keep = [*RUN_KEYS, "parametro", "pagina"]
        if resource != OTHER_RESOURCES:
            return parse_items(pages, resource, keep, fields)
        placed = "(item, index) -> struct(index + 1 AS posicao, item)"
        items = f"inline(transform({items_to_json('listing')}, {placed}))"
        return pages.selectExpr(*keep, "recurso", items)

    def close(self) -> None:
        """Free the staged pages, after which nothing made from this extraction can be computed."""
        release(self._pages, self._spoilers)


def get_request_outcomes(pages: DataFrame) -> DataFrame:
    """Whether each request ``failed``, and the ``item_count`` of its pages, usable or not."""
    return pages.groupBy(*REQUEST_KEY).agg(
        *named(failed="NOT bool_and(good)", item_count="sum(item_count)")
    )


def get_resource_outcomes(pages: DataFrame) -> DataFrame:
    """The requests, failures and items of each run and resource, and whether the run aborted."""
    run = f"PARTITION BY {', '.join(RUN_KEYS)}"
    aborted = f"bool_or(failed_requests > 0 AND {IS_ESSENTIAL}) OVER ({run})"
    return (
        get_request_outcomes(pages)
        .groupBy(*RUN_KEYS, "recurso")
        .agg(
            *named(
                requests="count(*)",
                failed_requests="count_if(failed)",
                item_count="sum(if(failed, 0, item_count))",
            )
        )
        .withColumns(columns(run_aborted=aborted))
    )
