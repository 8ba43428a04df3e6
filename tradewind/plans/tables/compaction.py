"""Small-file compaction for file-based destinations. A stream with a ten-second trigger writes 8,640 files a day."""

from dataclasses import replace

from tradewind.deployment import Deployment, Route


def compact(deployment: Deployment, generation: str) -> Deployment:
    """Compact each table into a new one suffixed with `generation` and return a deployment that uses the new tables.

    The old tables are left unchanged for their owner to drop after cutover. Rows and ids are preserved, and a
    replay of a stream's latest load is still detected, so the loader can resume from its checkpoint.
    """

    def compact_table(route: Route) -> Route:
        table = route.file_table()
        target = route.destination.successor(
            f"{Route.table_name(deployment.workspace, route.topic)}_{generation}"
        )
        target.table.append(table.read())
        return replace(route, destination=target)

    return replace(deployment, routes=deployment.for_each_route(compact_table))
